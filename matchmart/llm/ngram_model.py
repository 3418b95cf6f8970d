"""Language-model scores of documents: n-grams with stupid backoff.

A word scores its share among the words that follow the two words before it. Where no other document
holds this n-gram, it backs off to one word less before it, at ``BACKOFF`` times the share; a word that no other document
has counts as found once, one step further back. A document's own n-grams are taken off the counts before it is
scored, so it cannot vouch for itself: unlike text scores low, and a text that the corpus repeats scores
high. Texts from outside can be scored too, against all counts of a corpus.

*Counts.* Words and n-grams are known by 64-bit hashes, so there is no word list, and every
word and n-gram of the corpus is counted. The count table is partitioned by ranges of hashes. Documents are kept in blocks. A block sends each
of its different n-grams once, packed by range; there they are joined to the range's counts, which return to
the block. However common an n-gram is, it is one entry per block.

*Disk.* Hashes of words and counts are stored compressed. The ranges are counted in ``PASSES`` queries, so the disks hold the shuffle of one
part of the n-grams at a time.

Defined results: a NULL or empty text has no words and scores 0; repeated rows are counted
and scored each; an empty table gives an empty result. A very long text is a block of its own. Other columns than the
key and the text are not looked at.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from matchmart.llm.batches import map_slices
from matchmart.sources.stage import stage

PASSES = 4
# Ranges of hashes: at least so many, and more once they would hold more words than this.
LEAST_RANGES, RANGE_WORDS = 256, 1 << 22
# A block ends with the document that reaches this size.
BLOCK_WORDS = 1 << 18
CACHED_WORDS = 1 << 18
BACKOFF = 0.4
MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def packed(values: np.ndarray) -> bytes:
    """The array's size in bytes and its compressed content."""
    codec = pa.Codec("zstd", compression_level=3)
    return values.nbytes.to_bytes(8, "little") + codec.compress(values.tobytes(), asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), kind)


class WordHashes(dict):
    """64-bit hashes of words (bytes); the latest are kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def blocks_of(df: DataFrame) -> DataFrame:
    """Documents (doc, text) in blocks: their keys, sizes in words, and hashes of all words."""
    schema = StructType([StructField("docs", ArrayType(df.schema[0].dataType)), *StructType.fromDDL(
        "sizes array<long>, n long, words binary").fields])
    hashes = WordHashes()

    def grouped(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, docs, sizes, words = [], [], [], []

        def close() -> None:
            rows.append((docs.copy(), sizes.copy(), sum(sizes), packed(np.concatenate(words))))
            for part in (docs, sizes, words):
                part.clear()

        for place, text in enumerate(batch.column(1)):
            found = (text.as_py() or "").encode().split()
            docs.append(place)
            sizes.append(len(found))
            words.append(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))
            if sum(sizes) >= BLOCK_WORDS:
                close()
        if docs:
            close()
        ends = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(ends, batch.column(0)), pa.array([r[1] for r in rows], pa.list_(pa.int64())),
             pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.binary())], schema.names)

    return map_slices(df, schema, grouped).withColumn("block", F.monotonically_increasing_id())


def ngrams(words: np.ndarray, sizes: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the n-grams' hashes and where they start.

    ``sizes`` are those of the documents in ``words``; n-grams stay within one.
    """
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    starts, grams = np.arange(len(words)), words
    for length in range(1, order + 1):
        if length > 1:
            whole = left[starts] >= length
            starts = starts[whole]
            grams = grams[whole] * MIX[0] + words[starts + length - 1]
            grams = (grams ^ (grams >> np.uint64(32))) * MIX[1]
            grams ^= grams >> np.uint64(29)
        yield grams, starts


def word_scores(words: np.ndarray, sizes: np.ndarray, order: int, counts: np.ndarray, total: int,
                own: bool) -> np.ndarray:
    """The logarithm of each word's score.

    ``counts`` are those of all different n-grams in ``words``, in order of hash, and ``total`` is the number of
    words in the corpus. If the documents are in it themselves (``own``), their n-grams are taken off.
    """
    docs = np.repeat(np.arange(len(sizes)), sizes)
    others = np.maximum(total - sizes[docs] * own, 1)
    parts = list(ngrams(words, sizes, order))
    place = np.unique(np.concatenate([grams for grams, _ in parts]), return_inverse=True)[1]
    # For each length, how often other documents hold the n-gram that ends at a word.
    found = np.zeros((order + 1, len(words)), np.int64)
    found[0] = others
    cuts = np.cumsum([len(grams) for grams, _ in parts])[:-1]
    for length, ((_, starts), own_place) in enumerate(zip(parts, np.split(place, cuts)), start=1):
        held = counts[own_place]
        if own:
            _, same, times = np.unique(docs[starts] * len(counts) + own_place, return_inverse=True, return_counts=True)
            held = held - times[same]
        found[length, starts + length - 1] = held
    longest = np.minimum(np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1, order)
    # A word that is not found at all.
    scores = longest * math.log(BACKOFF) - np.log(others)
    for length in range(1, order + 1):
        known = found[length] > 0
        before = np.roll(found[length - 1], 1) if length > 1 else others
        scores[known] = ((longest - length) * math.log(BACKOFF))[known] + np.log(found[length][known] / before[known])
    return scores


def range_of(grams: np.ndarray, ranges: int) -> np.ndarray:
    """The range that each hash is in; ranges follow each other as the hashes do."""
    return ((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def totals(blocks: DataFrame, order: int, ranges: int, low: int, high: int) -> DataFrame:
    """(block, range, totals): the corpus's counts of a block's n-grams, in order of hash.

    Blocks whose documents are not ``counted`` ask for counts and add none. Only ranges from ``low`` to
    below ``high`` are looked at.
    """
    schema = "block long, range long, grams binary, counts binary"

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, words, counted in zip(*batch.columns):
                own = []
                for grams, _ in ngrams(unpacked(words.as_py(), np.uint64), sizes.values.to_numpy(), order):
                    place = range_of(grams, ranges)
                    own.append(grams[(place >= low) & (place < high)])
                grams, counts = np.unique(np.concatenate(own), return_counts=True)
                counts *= counted.as_py()
                found, starts = np.unique(range_of(grams, ranges), return_index=True)
                cuts = list(zip(starts, [*starts[1:], len(grams)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(found), pa.int64()), pa.array(found, pa.int64()),
                     pa.array([grams[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())],
                    ["block", "range", "grams", "counts"])

    def joined(rows: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g.as_py(), np.uint64) for g in rows["grams"]]
        counts = np.concatenate([np.frombuffer(c.as_py(), np.int64) for c in rows["counts"]])
        found, place = np.unique(np.concatenate(grams), return_inverse=True)
        every = np.zeros(len(found), np.int64)
        np.add.at(every, place, counts)
        back = np.split(every[place], np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"block": rows["block"], "range": rows["range"],
                         "totals": pa.array([packed(b) for b in back], pa.binary())})

    return (blocks.select("block", "sizes", "words", "counted").mapInArrow(sent, schema)
            .groupBy("range").applyInArrow(joined, "block long, range long, totals binary"))


def score(df: DataFrame, key: str = "doc_id", text: str = "text", order: int = 3,
          corpus: DataFrame | None = None) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (natural logarithm) and ``mean_log_score`` per row.

    The documents are scored against each other or, if ``corpus`` is given, against its texts.
    """
    def documents(rows: DataFrame, counted: bool) -> DataFrame:
        found = blocks_of(rows.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")))
        return found.withColumn("counted", F.lit(counted))

    blocks = documents(df, corpus is None)
    if corpus is not None:
        # Blocks are numbered apart from the documents' own.
        blocks = blocks.unionByName(documents(corpus, True).withColumn("block", -1 - F.col("block")))
    blocks = stage(blocks, "blocks")
    words, total = blocks.agg(F.sum("n"), F.sum(F.when(F.col("counted"), F.col("n")))).first()
    ranges = max(LEAST_RANGES, -(-(words or 0) // RANGE_WORDS))
    edges = [ranges * i // PASSES for i in range(PASSES + 1)]
    parts = [stage(totals(blocks, order, ranges, low, high), "totals") for low, high in zip(edges, edges[1:])]
    schema = StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(
        "n_words long, log_score double, mean_log_score double").fields])
    own = corpus is None

    def scored(block: pa.Table, counts: pa.Table) -> pa.Table:
        sizes = block["sizes"][0].values.to_numpy()
        every = [unpacked(t.as_py(), np.int64) for t in counts.sort_by("range")["totals"]]
        scores = word_scores(unpacked(block["words"][0].as_py(), np.uint64), sizes, order,
                             np.concatenate([np.empty(0, np.int64), *every]), total or 0, own)
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), scores, len(sizes)).astype(np.float64)
        means = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.Table.from_arrays([block["docs"][0].values, pa.array(sizes), pa.array(sums), means], schema.names)

    wanted = blocks.where("block >= 0").select("block", "docs", "sizes", "words")
    counted = reduce(DataFrame.union, parts).where("block >= 0")
    return wanted.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(scored, schema)
