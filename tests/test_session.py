"""Session helpers: shared output folder precedence and settings sized for input volume."""

from __future__ import annotations

from tickerhouse.session import new_run_dir, scale_conf, shared_dir


def test_shared_dir_prefers_the_explicit_output_setting(spark):
    before = spark.conf.get("tickerhouse.output.dir", None)
    try:
        spark.conf.set("tickerhouse.output.dir", "/shared/out/")
        assert shared_dir(spark) == "/shared/out"
        first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
        assert first.startswith("/shared/out/tickerhouse/job/") and first != second
    finally:
        if before is None:
            spark.conf.unset("tickerhouse.output.dir")
        else:
            spark.conf.set("tickerhouse.output.dir", before)
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_scale_conf_keeps_partitions_small():
    small = scale_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "200"
    huge = scale_conf(100 << 40, cores=16000)
    assert int(huge["spark.sql.shuffle.partitions"]) * (256 << 20) == 100 << 40
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
