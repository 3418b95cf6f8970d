"""Trie of the openings that conversations share, with figures for every node.

A node is a sequence of turns with which conversations start; the root has no turn. Its members
are the conversations that start with it.

*Method.* A conversation's path holds a hash of each turn. Splitters, taken from a sample of the
paths, deal the conversations to shards by range, so each shard is a part of the sorted order.
Members of one node can only lie in two shards if a splitter between them starts with the node.
These nodes are the skeleton: the trie of the splitters, small enough to send to every task. All
other nodes lie in one shard, which finishes them as its sorted paths pass by. For skeleton nodes the
shards give partial figures, which are then put together from the deepest node up.

*Size.* There is a splitter per shuffle partition, ``MOST_SHARDS`` at most, cut off after
``SPLITTER_TURNS`` turns; this bounds the skeleton. Splitters tell copies of a conversation apart by
id, so a large group of copies is spread over shards. A task holds one path and the figures of
children whose parent is not finished yet. Ids of a node pass as a stream when they are hashed.

Defined results: a NULL role or text counts as empty; turns with the same place are taken in order of
their hash; repeated rows are repeated turns; without conversations there is no node, not even a root.
Only the named columns are looked at.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.ordered import in_order, joined_sha256
from matchmart.sources.stage import stage

MOST_SHARDS, SPLITTER_TURNS, SAMPLE_PER_SHARD = 1024, 32, 32
# A turn in a path: 32 hex digits of its hash, then 8 of its text's size in bytes.
UNIT = 40
IDS_PER_PART = 4096
FIGURES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
           " saved_tokens long, ends_sha256 string")
# Nodes as the shards give them: ``node`` numbers a skeleton node, ``parent`` a parent in the skeleton.
# ``ids`` are those that end at a skeleton node, from ``conv_id`` on.
FOUND = FIGURES + ", node long, parent long, ids string"


def paths_of(turns: DataFrame, conversations: DataFrame, place: str, role: str, text: str) -> DataFrame:
    """(conv, path) of every conversation, those without a turn included."""
    filled = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)}
    unit = F.concat(F.md5(F.concat(F.length(filled[role]).cast("string"), F.lit(":"), filled[role], filled[text])),
                    F.lpad(F.hex(F.octet_length(filled[text])), 8, "0"))
    rows = turns.select(F.col("conv_id").alias("conv"), F.struct(F.col(place).alias("place"), unit.alias("unit")).alias("turn"))
    rows = rows.unionByName(conversations.select(F.col("conv_id").alias("conv")), allowMissingColumns=True)
    return rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv", F.expr("array_join(turns.unit, '')").alias("path"))


def splitters(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Paths (with an id) that cut the conversations in about ``shards`` equal ranges."""
    longest = UNIT * SPLITTER_TURNS
    drawn = paths.orderBy(F.xxhash64("conv"), "conv").limit(shards * SAMPLE_PER_SHARD)
    cut = drawn.select(F.substring("path", 1, longest).alias("path"),
                       F.when(F.length("path") <= longest, F.col("conv")).otherwise(-2**63).alias("conv"))
    sample = sorted(map(tuple, cut.collect()))
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def skeleton_of(cuts: list[tuple[str, int]]) -> dict[str, int]:
    """A number for each beginning of a splitter's path; beginnings come before what they begin."""
    starts = {path[:end] for path, _ in cuts for end in range(0, len(path) + 1, UNIT)} | {""}
    return {start: number for number, start in enumerate(sorted(starts))}


class Node:
    """A node under way: its figures so far, and its finished children."""

    def __init__(self, number: int | None, size: int):
        self.number, self.size = number, size
        self.conv, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.ids, self.waiting = hashlib.sha256(), [], []


class Shard:
    """Finishes the nodes of one shard, given its paths in order; ``rows`` collects them."""

    def __init__(self, skeleton: dict[str, int]):
        self.skeleton, self.rows, self.path = skeleton, [], ""
        self.open = [Node(skeleton[""], 0)]

    def add(self, path: str, conv: int) -> None:
        shared = 0
        while path[shared:shared + UNIT] == self.path[shared:shared + UNIT] != "":
            shared += UNIT
        self.close(shared // UNIT + 1)
        for end in range(shared + UNIT, len(path) + 1, UNIT):
            inside = self.open[-1].number is not None
            self.open.append(Node(self.skeleton.get(path[:end]) if inside else None, int(path[end - 8:end], 16)))
        self.path, node = path, self.open[-1]
        if node.number is None:
            node.ends.update(f"{',' * (node.convs > 0)}{conv}".encode())
        else:
            node.ids.append(conv)
            if len(node.ids) == IDS_PER_PART:
                self.send_ids(node)
        node.convs += 1
        node.conv = conv if node.conv is None else min(node.conv, conv)

    def send_ids(self, node: Node) -> None:
        if node.ids:
            self.rows.append((node.ids[0], *[None] * 7, node.number, None, ",".join(map(str, node.ids))))
            node.ids = []

    def close(self, depth: int) -> None:
        """Finishes the open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            for child in node.waiting:
                self.rows.append((*child[:2], node.conv, *child[3:]))
            if above:
                above.convs += node.convs
                above.conv = node.conv if above.conv is None else min(above.conv, node.conv)
            if node.number is not None:
                self.send_ids(node)
                self.rows.append((node.conv, len(self.open), None, node.convs, node.children, node.leaves,
                                  node.saved, None, node.number, node.size, None))
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
            row = (node.conv, len(self.open), None, node.convs, node.children, leaves, saved,
                   node.ends.hexdigest(), None, above.number, None)
            (self.rows if above.number is not None else above.waiting).append(row)
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved


def combined(skeleton: dict[str, int], partial: list, hashes: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes, with the number of each, from the sums that shards gave for them."""
    figures = {r["node"]: r.asDict() for r in partial}
    names = {number: start for start, number in skeleton.items()}
    rows = []
    for number in sorted(figures, reverse=True):
        node = figures[number]
        parent = figures[skeleton[names[number][:-UNIT]]] if names[number] else None
        leaves, saved = node["leaves"] or 1, node["saved"] + (node["convs"] - 1) * node["size"]
        if parent:
            parent["children"] += 1
            parent["leaves"] += leaves
            parent["saved"] += saved
        rows.append((node["conv"], node["depth"], parent and parent["conv"], node["convs"], node["children"],
                     leaves, saved, hashes.get(number, hashlib.sha256().hexdigest()), number))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame, place: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per node. ``turns`` and ``conversations`` share the column ``conv_id`` (long).

    ``conv_id`` is a node's smallest member, ``parent_conv_id`` its parent's (NULL for the root),
    ``n_leaves`` counts nodes without children from the node down, ``saved_tokens`` the bytes of text that
    members need not repeat from the node down, and ``ends_sha256`` hashes the ids of members without
    further turns.
    """
    spark = turns.sparkSession
    paths = stage(paths_of(turns, conversations, place, role, text), "paths")
    cuts = splitters(paths, min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_SHARDS))
    skeleton = skeleton_of(cuts)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, pair) for pair in zip(path, conv)], dtype="int32")

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = None, None
        names = [part.split()[0] for part in FOUND.split(", ")]
        kinds = [pa.string() if part.endswith("string") else pa.int64() for part in FOUND.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for number, path, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if number != place:
                    if current:
                        current.close(0)
                        yield table(current.rows)
                    current, place = Shard(skeleton), number
                current.add(path, conv)
            if current and current.rows:
                yield table(current.rows)
                current.rows = []
        if current:
            current.close(0)
            yield table(current.rows)

    dealt = in_order(paths.where("conv IS NOT NULL").withColumn("shard", shard("path", "conv")), "shard", "path", "conv")
    found = stage(dealt.select("shard", "path", "conv").mapInArrow(finished, FOUND), "nodes")
    # The size of a skeleton node's last text stands in the column of its parent's number.
    partial = found.where("node IS NOT NULL AND ids IS NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv"), F.max("depth").alias("depth"), F.sum("n_convs").alias("convs"),
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.max("parent").alias("size")).collect()
    ids = in_order(found.where("ids IS NOT NULL"), "node", "conv_id")
    hashes = dict(map(tuple, joined_sha256(ids, "node", "ids", ",").collect()))
    known = spark.createDataFrame(combined(skeleton, partial, hashes), FIGURES + ", node long")
    parents = F.broadcast(known.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    columns = [part.split()[0] for part in FIGURES.split(", ")]
    others = (found.where("node IS NULL").join(parents, "parent", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return others.select(*columns).unionByName(known.select(*columns))
