"""The trie of all conversation beginnings, built by peeling off last turns.

A conversation is reduced to its path: one digest and text size for each turn. Paths are
dealt out to tasks in order, so the conversations below a node lie side by side. Each
task starts at its greatest depth. At every depth it merges the conversations that end
there with the nodes left over from the depth below, which gives that depth's nodes;
then it strips their last turn and regroups them. Counts are added up on the way, so one
pass finds the nodes and all that is known about them.

Only nodes on the first or last path of a task can go on in the next one. These few are
merged afterwards, less what neighbouring tasks have both counted.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import written

TURN = 24  # bytes of a turn in a path: 16 of its digest, 8 of its text's size
HELD = 64 << 20  # bytes of paths and ids that are peeled together, about; a task with more goes on with another part

NO_ENDS = hashlib.sha256().hexdigest()

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
ROWS = ("kind string, part long, depth long, node binary, parent binary, conv_id long, parent_conv_id long, "
        + ", ".join(f"{c} long" for c in COUNTS) + ", ends_sha256 string, path binary, last_path binary, ids string")
NAMES = [column.split()[0] for column in ROWS.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation in ``turns``, and of those in ``conversations`` that have none.

    Texts are digested before they move, so a turn takes a few bytes of its conversation's row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), F.concat(digest, size).alias("name")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["name"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN] else (low, middle - 1)
    return low


def size_of(path: bytes, depth: int) -> int:
    """UTF-8 bytes of the text of a path's turn at a depth; the root has none."""
    return int.from_bytes(path[depth * TURN - 8:depth * TURN]) if depth else 0


def node_names(path: bytes) -> list[bytes]:
    """A digest for each beginning of a path, the empty one first."""
    running, names = hashlib.sha256(), []
    for depth in range(len(path) // TURN + 1):
        running.update(path[(depth - 1) * TURN:depth * TURN] if depth else b"")
        names.append(running.digest()[:16])
    return names


def peel(paths: list[bytes], members: list[int], smallest: list[int], ends: list[str]) -> Iterator[dict]:
    """The nodes above distinct ``paths``, given in order, with the members and smallest id of each path.

    Nodes on the first or last path carry their name, and their children that of the parent.
    """
    last = len(paths) - 1
    common = [shared_turns(a, b) for a, b in zip(paths, paths[1:])] + [-1]
    ending = defaultdict(list)
    for i, path in enumerate(paths):
        ending[len(path) // TURN].append(i)
    first_names, last_names = node_names(paths[0]), node_names(paths[-1])
    below: list[dict] = []  # nodes one turn deeper, in order
    for depth in range(max(ending), -1, -1):
        nodes: list[dict] = []
        ended = [{"from": i, "to": i, "n_convs": members[i], "conv_id": smallest[i], "n_children": 0, "n_leaves": 0,
                  "saved_tokens": 0, "ends_sha256": ends[i], "below": []} for i in ending[depth]]
        # Survivors lose their last turn: they become parts of their parents.
        stripped = [{"from": n["from"], "to": n["to"], "n_convs": n["n_convs"], "conv_id": n["conv_id"], "n_children": 1,
                     "n_leaves": n["n_leaves"], "saved_tokens": n["saved_tokens"], "ends_sha256": NO_ENDS, "below": [n]} for n in below]
        for piece in sorted(chain(ended, stripped), key=lambda n: n["from"]) if ended and stripped else ended or stripped:
            node = nodes[-1] if nodes else None
            if node is None or piece["from"] != node["to"] + 1 or common[node["to"]] < depth:
                nodes.append(piece)
                continue
            # The path that ends at this node, if any, comes first, so the node has its digest of ends.
            node["to"] = piece["to"]
            node["conv_id"] = min(node["conv_id"], piece["conv_id"])
            for count in COUNTS:
                node[count] += piece[count]
            node["below"] += piece["below"]
        for node in nodes:
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * size_of(paths[node["from"]], depth)
            node["depth"] = depth
            node["node"] = first_names[depth] if node["from"] == 0 else last_names[depth] if node["to"] == last else None
            for child in node.pop("below"):
                child["parent"] = node["node"]
                child["parent_conv_id"] = None if node["node"] else node["conv_id"]
                yield child
        below = nodes
    yield from below


def peeled(paths: DataFrame) -> DataFrame:
    """What each task finds: nodes, its first and last path (``edge``), and the ids that end on nodes of these (``ends``)."""
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("path", "conv_id")
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[column.split()[1]])
                        for name, column in zip(NAMES, ROWS.split(", "))])

    def part_rows(part: int, runs: list[tuple[bytes, list[int]]]) -> Iterator[dict]:
        texts = [",".join(map(str, ids)) for _, ids in runs]
        found = [path for path, _ in runs]
        yield {"kind": "edge", "part": part, "path": found[0], "last_path": found[-1]}
        for i, path in enumerate(found):
            if i == 0 or found[-1].startswith(path):
                yield {"kind": "ends", "part": part, "node": node_names(path)[-1], "ids": texts[i]}
        ends = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        for node in peel(found, [len(ids) for _, ids in runs], [ids[0] for _, ids in runs], ends):
            yield node | {"kind": "node", "part": part}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs, held = TaskContext.get().partitionId() << 32, [], 0

        def closed() -> Iterator[pa.RecordBatch]:
            rows = []
            for row in part_rows(part, runs):
                rows.append(row)
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for path, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held > HELD:
                    yield from closed()
                    part, runs, held = part + 1, [], 0
                if not runs or runs[-1][0] != path:
                    runs.append((path, []))
                    held += len(path)
                runs[-1][1].append(conv)
                held += 40
        if runs:
            yield from closed()

    return ordered.mapInArrow(run, ROWS)


def counted_twice(edges: DataFrame) -> DataFrame:
    """Corrections for nodes that two neighbouring parts have both counted, from each part's first path and the last one before it."""
    pairs = edges.select("path", F.lag("last_path").over(Window.orderBy("part")).alias("before")).where("before is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, before in zip(*(column.to_pylist() for column in batch.columns)):
                common, size, names = shared_turns(path, before), 0, node_names(path)
                # The path before was taken for a leaf. It goes on here, or is counted here again.
                leaf = common == len(before) // TURN
                for depth in range(common, -1, -1):
                    size += size_of(path, depth)
                    rows.append({"node": names[depth], "n_children": -int(depth < common), "n_leaves": -int(leaf), "saved_tokens": size})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("node", pa.binary()), *((c, pa.int64()) for c in ("n_children", "n_leaves", "saved_tokens"))]))

    return pairs.mapInArrow(run, "node binary, n_children long, n_leaves long, saved_tokens long")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the digest of all ids that end on it, read in order; no list of ids is held whole."""
    ordered = ends.select("node", "part", "ids").distinct().repartition("node").sortWithinPartitions("node", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = {"node": [], "ends_sha256": []}
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done["node"].append(now)
                    done["ends_sha256"].append(digest.hexdigest())
                now, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
        if now is not None:
            yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [digest.hexdigest()]})

    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones (``conv_id``), which have no turns and end at
    the root. Returns ``conv_id`` (smallest member: conversation that begins so), ``depth``, ``parent_conv_id`` (the parent's
    smallest member; null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree, itself included), ``saved_tokens`` (UTF-8 bytes that sharing saves in the subtree: each
    node's last text, once less than its members) and ``ends_sha256`` (of the ids of the members
    that end there, ascending, comma-joined).

    Null roles and texts are empty. Turns are ordered by number, null first, and equal numbers by
    a digest of role and text; repeated rows are turns of their own. Rows without conv_id are left out. No
    conversations: no rows. A conversation's path, 24 bytes a turn, is held as one value.
    """
    found = written(peeled(conversation_paths(turns, conversations)), "prefix_trie")
    nodes = found.where("kind = 'node'").select(*(c for c in NAMES if c not in ("kind", "part", "path", "last_path", "ids")))
    partial = nodes.where("node is not null").drop("ends_sha256")
    merged = partial.unionByName(counted_twice(found.where("kind = 'edge'")), allowMissingColumns=True).groupBy("node").agg(
        F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS))
    merged = written(merged.join(ends_digests(found.where("kind = 'ends'")), "node", "left").fillna(NO_ENDS, ["ends_sha256"]), "prefix_trie_edges")
    # At most two paths for each part have named nodes, so this side is small, and Spark broadcasts it if it is.
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("named_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    whole = nodes.where("node is null")
    open_ended = whole.where("parent is not null").drop("parent_conv_id").unionByName(merged)
    return whole.where("parent is null").select(*columns).unionByName(
        open_ended.join(parents, "parent", "left").withColumnRenamed("named_parent", "parent_conv_id").select(*columns))
