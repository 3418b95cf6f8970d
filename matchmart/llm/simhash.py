"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Finding the pairs:

1. *Embedding.* A fingerprint is cut into 32 segments of two bits and mapped to the number
   of set bits in each. Two fingerprints differ in at least as many bits as these vectors
   are apart in Manhattan distance. Segments this short keep unlike fingerprints apart:
   two random ones meet about twice in 10^11 pairs.
2. *Grid range join.* Every fingerprint is entered in the grid cell of its vector and in
   the cells one step away. Two vectors at distance two or less always share a cell
   (the point half way), and two that share a cell are never further apart. Cells with one
   fingerprint are done.
3. *Exact check.* The rest are compared through their one-bit neighbours: two fingerprints
   differ in at most two bits exactly if some value is within one bit of both. At most 65
   different fingerprints lie within one bit of a value, so these groups stay small however
   many documents resemble each other.

Only different fingerprints take part; copies meet in an aggregate before.

Defined results: a NULL text counts as a text without words; texts without words have
fingerprint zero and are linked like any others; repeated rows fall into one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.components import connected_components
from matchmart.sources.stage import stage

SEED = 42
BLOCK_BYTES = 1 << 18
# A-Z to a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WHITE_SPACE = b" \t\n\v\f\r"
# The lower bit of every two-bit segment.
LOWER_BITS = 0x5555555555555555


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words in blocks, so a very long text needs little memory."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end] not in WHITE_SPACE:
            end += 1
        yield data[start:end].translate(LOWER).split()
        start = end


def fingerprint(data: bytes, size: int = 3) -> int:
    """Bit i is set if it is set in over half of the hashes of all shingles, repeats included."""
    set_bits, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_blocks(data):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        if len(hashes):
            set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[-(size - 1):] if size > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", size: int = 3,
                     out: str = "fingerprint") -> DataFrame:
    """Add ``out``: the 64-bit SimHash of ``text`` over shingles of ``size`` words (a long)."""
    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint((t.as_py() or "").encode(), size) for t in texts]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return df.withColumn(out, hashed(F.col(text).cast("string")))


def candidates(prints: DataFrame) -> DataFrame:
    """Of the different ``fingerprint`` values, those that share a grid cell with another.

    A cell holds the counts 0, 1 and 2 of its segments as 00, 01 and 11. One step in the
    grid is then one changed bit, as long as no segment becomes 10.
    """
    shifted = "shiftrightunsigned(fingerprint, 1)"
    vector = (f"((fingerprint | {shifted}) & {LOWER_BITS}L)"
              f" | shiftleft(fingerprint & {shifted} & {LOWER_BITS}L, 1)")
    steps = ("filter(transform(sequence(0, 63), i -> v ^ shiftleft(1L, i)),"
             f" c -> (shiftrightunsigned(c, 1) & ~c & {LOWER_BITS}L) = 0)")
    entered = (prints.selectExpr("fingerprint", f"{vector} AS v")
               .selectExpr("fingerprint", f"explode(concat(array(v), {steps})) AS cell"))
    shared = (entered.groupBy("cell")
              .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low <> high").select("cell"))
    return entered.join(shared, "cell", "left_semi").select("fingerprint").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Links (fingerprint, other) that join all values at two or fewer differing bits.

    Values within one bit of a common value are at most two bits apart; each links to the
    smallest of them.
    """
    near = "transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))"
    met = candidates(prints).selectExpr(
        "fingerprint", f"explode(concat(array(fingerprint), {near})) AS shared")
    least = met.selectExpr("fingerprint", "min(fingerprint) OVER (PARTITION BY shared) AS other")
    return least.where("fingerprint <> other").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    size: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key among the documents that can be reached over
    links. It is NULL only where no document of the group has a key.
    """
    marked = with_fingerprint(df.select(F.col(key).alias("doc"), F.col(text).alias("text")),
                              "text", size).select("doc", "fingerprint")
    documents = stage(marked, "fingerprints")
    prints = stage(documents.groupBy("fingerprint").agg(F.min("doc").alias("least")),
                   "distinct_fingerprints")
    roots = connected_components(links(prints))
    linked = prints.join(roots, prints.fingerprint == roots.node).select("node", "root", "least")
    groups = linked.join(linked.groupBy("root").agg(F.min("least").alias("group")), "root")
    named = (prints.join(groups.select(F.col("node").alias("fingerprint"), "group"),
                         "fingerprint", "left")
             .select("fingerprint", F.coalesce("group", "least").alias("component_id")))
    return documents.join(named, "fingerprint").select(
        F.col("doc").alias(key), "fingerprint", "component_id")
