"""tickerhouse: a stock-market warehouse and investor-sentiment workload on Spark.

The package cleans raw company listings, daily price files and quarterly revenue
sheets; loads them into an operational layer and a star-schema warehouse; answers
OLAP questions over it; streams investor messages into per-company sentiment
counts; scores message text with word lexicons; and relates sentiment to prices.

Everything is a function from DataFrames to DataFrames (``operators``), composed
into jobs that read input tables and write published layers (``plans``), with
Structured Streaming jobs in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
