"""A prefix tree of conversations: who shares which beginning, and what a
cache of common beginnings would save.

Conversations are sorted by their turns and dealt in ranges. Each range is a
ternary search tree: a node has one turn, two subtrees of smaller and larger
siblings, and one of the turns that follow it. Inserting the median first
keeps siblings balanced. Beginnings that cross into the next range lie on a
range's first or last conversation only; these few nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.llm.shared import parallelism, staged

KEY = 32  # hexadecimal digits that stand for a turn
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns, nulls as
    empty strings. Turns without a number come first; equal numbers are
    ordered by role and text. Rows without a ``conv_id`` are left out."""
    full = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return full.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, its ``path`` (one key per turn, joined) and the ``sizes`` of its texts."""
    turn = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    rows = ordered_turns(turns).select("conv_id", F.struct("place", F.substring(F.sha2(turn, 256), 1, KEY).alias("key"), F.octet_length("text").alias("size")).alias("turn"))
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = every.join(paths, "conv_id", "left")
    turns = F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType))
    return paths.select("conv_id", F.array_join(F.transform(turns, lambda t: t["key"]), "").alias("path"), F.transform(turns, lambda t: t["size"]).alias("sizes"))


def _with_ids(paths: DataFrame) -> DataFrame:
    """One row per distinct path and part of its members: their ids as text, in
    order. Equal conversations are many tasks' work, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, same in groupby(batch.to_pylist(), key=lambda r: r["path"]):
                same = list(same)
                ids = ",".join(str(r["conv_id"]) for r in same)
                rows.append({"path": path, "sizes": same[0]["sizes"], "least": same[0]["conv_id"], "count": len(same), "ids": ids})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("path", pa.string()), ("sizes", pa.list_(pa.int32())), ("least", pa.int64()), ("count", pa.int64()), ("ids", pa.string())])
    ordered = paths.repartitionByRange(parallelism(paths.sparkSession), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(run, "path string, sizes array<int>, least long, count long, ids string")


class TernaryTree:
    """Sequences of numbers with their shared beginnings. Node 0 is the root; a
    node comes after its parent. ``low`` and ``high`` lead to siblings, ``first``
    to the top of the tree of children."""

    def __init__(self) -> None:
        self.symbol, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.low, self.high, self.first = [0], [0], [0]

    def insert(self, sequence: list[int], sizes: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root on."""
        nodes = [0]
        for symbol, size in zip(sequence, sizes):
            branch, at = self.first, nodes[-1]
            while branch[at] and self.symbol[branch[at]] != symbol:
                at = branch[at]
                branch = self.low if symbol < self.symbol[at] else self.high
            if not branch[at]:
                branch[at] = len(self.symbol)
                for column, value in zip((self.symbol, self.parent, self.depth, self.size), (symbol, nodes[-1], len(nodes), size)):
                    column.append(value)
                for column in (self.low, self.high, self.first):
                    column.append(0)
            nodes.append(branch[at])
        return nodes


def _median_first(count: int) -> Iterator[int]:
    spans = [(0, count)]
    for start, end in spans:
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def _add_up(parent: list[int], size: list[int], totals: np.ndarray, least: list[int], open_ends: set[int]) -> None:
    """Add every node's totals (members, children, leaves, savings) to its parent's,
    from the last node back. Nodes in ``open_ends`` continue in other ranges: they
    keep what lies below them and hand nothing on."""
    for node in range(len(parent) - 1, -1, -1):
        if node in open_ends:
            continue
        members, children, leaves, saved = totals[node]
        totals[node][2:] = leaves or 1, saved + (members - 1) * size[node]
        if node:
            above = totals[parent[node]]
            above[0] += members
            above[1] += 1
            above[2] += totals[node][2]
            above[3] += totals[node][3]
            least[parent[node]] = min(least[parent[node]], least[node])


_NONE = (1 << 63) - 1
_EDGE = "range int, node int, up int, symbol string, size long, members long, children long, leaves long, saved long"


def _range_trees(parts: DataFrame) -> DataFrame:
    """All nodes of the range's trees. Nodes that may continue in other ranges
    have a ``node`` number and unfinished totals; others that hang below such
    a one name it in ``up`` instead of a parent."""
    columns = f"{_NODE}, {_EDGE}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (r for batch in batches for r in batch.to_pylist())
        for path, same in groupby(rows, key=lambda r: r["path"]):
            digest, count, first = hashlib.sha256(), 0, None
            for part in same:
                digest.update(f"{',' if first else ''}{part['ids']}".encode())
                first, count = first or part, count + part["count"]
            found.append((path, first["sizes"], first["least"], count, digest.hexdigest()))
        if not found:
            return
        keys = [[path[i : i + KEY] for i in range(0, len(path), KEY)] for path, *_ in found]
        names = sorted({k for own in keys for k in own})
        number = {key: i for i, key in enumerate(names)}  # the range's dictionary of turns
        tree, ends, edges = TernaryTree(), {}, set()
        for i in _median_first(len(found)):
            nodes = tree.insert([number[k] for k in keys[i]], found[i][1])
            ends[nodes[-1]] = found[i]
            if i in (0, len(found) - 1):
                edges.update(nodes)
        totals, least = [[0, 0, 0, 0] for _ in tree.parent], [_NONE] * len(tree.parent)
        for node, (_, _, first, count, _) in ends.items():
            totals[node][0], least[node] = count, first
        _add_up(tree.parent, tree.size, totals, least, edges)
        own = TaskContext.get().partitionId()
        out = []
        for node, ((members, children, leaves, saved), up) in enumerate(zip(totals, tree.parent)):
            shared = {"conv_id": least[node], "depth": tree.depth[node], "ends_sha256": ends[node][4] if node in ends else NO_ENDS, "range": own}
            if node in edges:
                symbol = names[tree.symbol[node]] if node else None
                shared |= {"node": node, "up": up, "symbol": symbol, "size": tree.size[node], "members": members, "children": children, "leaves": leaves, "saved": saved}
            else:
                shared |= {"n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
                shared |= {"up": up} if up in edges else {"parent_conv_id": least[up]}
            out.append(shared)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, schema=_schema(columns))
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=_schema(columns))

    ordered = parts.repartitionByRange(parallelism(parts.sparkSession), "path").sortWithinPartitions("path", "least")
    return ordered.mapInArrow(run, columns)


def _merged_edges(edges: DataFrame) -> DataFrame:
    """The nodes that ranges share, finished; ``range`` and ``node`` name each
    range's part of them, and the totals stand in one of these rows only.

    One task does this: it reads two conversations per range."""
    columns = f"{_NODE}, range int, node int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, size, depth, totals, least, ends = [], [], [], [], [], []
        known, places = {}, {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            place = (places[row["range"], row["up"]], row["symbol"]) if row["node"] else None
            at = places[row["range"], row["node"]] = known.setdefault(place, len(parent))
            if at == len(parent):
                for column, value in zip((parent, size, depth, totals, least, ends), (place[0] if place else -1, row["size"], row["depth"], [0] * 4, _NONE, NO_ENDS)):
                    column.append(value)
            totals[at] = [a + row[c] for a, c in zip(totals[at], ("members", "children", "leaves", "saved"))]
            least[at] = min(least[at], row["conv_id"])
            ends[at] = row["ends_sha256"] if row["ends_sha256"] != NO_ENDS else ends[at]
        _add_up(parent, size, totals, least, set())
        out, written = [], set()
        for (number, node), at in places.items():
            row = {"conv_id": least[at], "range": number, "node": node}
            if at not in written:
                written.add(at)
                members, children, leaves, saved = totals[at]
                row |= {"depth": depth[at], "parent_conv_id": least[parent[at]] if at else None, "n_convs": members, "n_children": children}
                row |= {"n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends[at]}
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=_schema(columns))

    return edges.repartition(1).sortWithinPartitions("range", "node").mapInArrow(run, columns)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``, if
    given, names further conversations that may lack turns. A node is told by
    ``conv_id``, the smallest conversation that begins so, and ``depth``, the
    number of turns. ``n_convs`` counts these conversations, ``n_children`` the
    next turns they have, ``n_leaves`` the beginnings below that nobody
    continues. ``saved_tokens`` adds up, over the node and all below, the bytes of
    the last text times the conversations but one. ``ends_sha256`` is the digest of
    the ids that end here, ascending and joined by commas.

    Turns are equal if role and text are; null counts as empty. Turns without
    a number come first, equal numbers are ordered by role and text, and repeated
    rows are turns of their own. Rows without a ``conv_id`` are left out. Other
    columns are not read. Without conversations the result is empty.
    A task holds the distinct turns of its range, and a conversation is one row
    of about 40 bytes per turn."""
    parts = staged(_with_ids(staged(_paths(turns, conversations), "conversations")), "distinct-conversations")
    nodes = staged(_range_trees(parts), "range-trees")
    merged = staged(_merged_edges(nodes.where("node is not null").select("conv_id", "depth", "ends_sha256", *_schema(_EDGE).names)), "shared-beginnings")
    final = _schema(_NODE).names
    above = merged.select("range", F.col("node").alias("up"), F.col("conv_id").alias("above"))
    inner = nodes.where("node is null").join(above, ["range", "up"], "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return inner.select(*final).unionByName(merged.where("depth is not null").select(*final))
