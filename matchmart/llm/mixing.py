"""Mixing sources to target weights, by tokens, over a tree such as domain, language, source.

*Budgets.* The total goes down the tree in proportion to the weights of siblings. A node
that has too few tokens gets all it has, and its siblings share the rest; only what a whole
branch cannot supply goes to the branches beside it, one level up.

*Selection.* A leaf's documents are put in a seeded order, anew for each epoch, and the leaf
gives the prefix that fills its budget: whole epochs, then part of one. The last document of
the prefix may run over the budget.

The end of the prefix is found without sorting a leaf: tokens are summed in 4,096 steps of
the order, and only the step that holds the end is ranked. Documents are then selected
where they lie, by comparing their place in the order with the end of their leaf's prefix.

Defined results: NULL in a level counts as the value ``unknown``; texts without tokens are
selected if their place is in the prefix; repeated rows share a place and are selected
together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.sources.stage import drop_staged, stage

UNKNOWN = "unknown"
STEP_BITS = 12


def word_count(text: str = "text") -> Column:
    """Words of a text: the number of runs without white space, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")),
                      F.lit(0)).cast("long")


def leaf_budgets(sizes: Mapping[tuple, int], weights: Mapping[tuple, float], total: float,
                 max_epochs: float = 1.0) -> dict[tuple, float]:
    """Tokens to take from each leaf.

    ``sizes`` has the tokens of every leaf by its path. ``weights`` has weights by path of a
    leaf or an inner node, relative to its siblings; 1 where none is given. No leaf gives
    more than ``max_epochs`` times its size.
    """
    def share(path: tuple, leaves: list[tuple], amount: float) -> dict[tuple, float]:
        if leaves == [path]:
            return {path: amount}
        branches: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            branches.setdefault(leaf[:len(path) + 1], []).append(leaf)
        room = {b: max_epochs * sum(sizes[x] for x in own) for b, own in branches.items()}
        given: dict[tuple, float] = {}
        while len(given) < len(branches):
            open_ = {b: weights.get(b, 1.0) for b in branches if b not in given}
            left, parts = amount - sum(given.values()), sum(open_.values())
            want = {b: left * w / parts if parts else 0.0 for b, w in open_.items()}
            short = {b: room[b] for b in open_ if want[b] >= room[b]}
            given |= short or want
        return {leaf: n for b, own in branches.items() for leaf, n in share(b, own, given[b]).items()}

    return share((), sorted(sizes), total) if sizes else {}


def _turn(seed: int, epoch: str, key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch), F.col(key))


def mix(df: DataFrame, levels: list[str], weights: Mapping[tuple, float], key: str = "doc_id",
        tokens: Column | None = None, share: float = 1.0, max_epochs: int = 4,
        seed: int = 17) -> DataFrame:
    """The mixed documents: all columns of ``df`` and ``epoch``, from 0.

    The total is ``share`` times the tokens of ``df`` (words of ``text`` unless ``tokens``
    gives another count). A document taken in several epochs appears once for each. The
    driver sees one row per leaf.
    """
    spark = df.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    paths = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(n)
             for c, n in zip(levels, names)]
    size = word_count() if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    slim = stage(df.select(*paths, F.col(key).alias("_key"), size.alias("_tokens")), "mix")
    sizes = {tuple(row)[:-1]: row["n"] for row in
             slim.groupBy(*names).agg(F.sum("_tokens").alias("n")).collect()}
    budgets = leaf_budgets(sizes, weights, share * sum(sizes.values()), max_epochs)
    plan = [(*leaf, int(n // sizes[leaf]) if sizes[leaf] else 0,
             float(n % sizes[leaf]) if sizes[leaf] else 0.0) for leaf, n in budgets.items()]
    schema = pa.schema([*((n, pa.string()) for n in names), ("_epochs", pa.int32()),
                        ("_rest", pa.float64()), ("_last", pa.int64())])

    def leaf_table(rows: list[tuple]) -> DataFrame:
        # Spark knows the size of an Arrow table, so it joins a small one without moving documents.
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema))

    leaves = leaf_table(plan)

    # The place of the last document of each leaf's partial epoch.
    placed = (slim.join(leaves.where("_rest > 0"), names)
              .withColumn("_turn", _turn(seed, "_epochs", "_key"))
              .withColumn("_step", F.shiftright("_turn", 64 - STEP_BITS)))
    steps = Window.partitionBy(*names).orderBy("_step")
    ends = (placed.groupBy(*names, "_step").agg(F.sum("_tokens").alias("_sum"))
            .withColumn("_before", F.sum("_sum").over(steps) - F.col("_sum"))
            .join(leaves, names).where("_before < _rest AND _before + _sum >= _rest")
            .select(*names, "_step", "_before"))
    within = Window.partitionBy(*names).orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    last = (placed.join(ends, [*names, "_step"])
            .withColumn("_before", F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
            .where("_before < _rest").groupBy(*names).agg(F.max("_turn").alias("_last")))
    ends = {tuple(row)[:-1]: row["_last"] for row in last.collect()}
    drop_staged(slim)
    leaves = leaf_table([(*row, ends.get(row[:len(names)])) for row in plan])

    taken = F.col("_epochs") + F.when(_turn(seed, "_epochs", key) <= F.col("_last"), 1).otherwise(0)
    return (df.drop("epoch").select("*", *paths).join(leaves, names)
            .withColumn("_taken", taken).where("_taken > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)))
            .drop(*names, "_epochs", "_rest", "_last", "_taken"))
