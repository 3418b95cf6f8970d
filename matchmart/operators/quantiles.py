"""Exact quantiles of many columns at once, by radix selection.

Doubles are read as 64-bit whole numbers in the same order. The first pass counts the values by
their leading bits; running totals show which group holds each wanted rank. The next pass counts
only the values of those groups, by more bits, until a group holds one value or the wanted one is
its smallest or largest. Columns of counts and other small whole numbers need one pass, and none
needs more than ``len(BITS)``.

Each task counts on its own, so what is shuffled is one row per task and group, never a row per
value. The groups of a column are bounded by the bits of a pass, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading bits known after each pass: sign, exponent and 8 bits of the fraction at first.
BITS = (20, 42, 64)
# Groups of a column that a task holds before it hands them on.
MOST_HELD = 1 << 14
GROUPS = "table string, column string, parent bigint, prefix bigint, n bigint, low double, high double"


class Wanted(NamedTuple):
    """A rank (from 0) looked for in the group with leading bits ``parent``, which ``before`` values precede."""

    table: str
    column: str
    rank: int
    parent: int = 0
    before: int = 0


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers that are in the same order as the doubles; both zeros are alike."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))


def _merged(prefix: np.ndarray, n: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups with equal ``prefix`` as one."""
    if not len(prefix):
        return prefix, n, low, high
    order = np.argsort(prefix, kind="stable")
    prefix = prefix[order]
    starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
    return (prefix[starts], np.add.reduceat(n[order], starts), np.minimum.reduceat(low[order], starts),
            np.maximum.reduceat(high[order], starts))


def _group_counter(table: str, parents: dict[str, np.ndarray], known: int, bits: int,
                   most_held: int):
    """Per-task function: counts by ``bits`` leading bits of the values whose first ``known`` are in ``parents``."""

    def rows(column: str, groups: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        prefix, n, low, high = groups
        parent = prefix >> (bits - known) if known else np.zeros_like(prefix)
        return pa.RecordBatch.from_pydict({
            "table": pa.array([table] * len(prefix), pa.string()),
            "column": pa.array([column] * len(prefix), pa.string()),
            "parent": parent, "prefix": prefix, "n": n, "low": low, "high": high})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for column, inside in parents.items():
                values = batch[column].drop_null().to_numpy(zero_copy_only=False)
                order = ordered_bits(values)
                if known:
                    chosen = np.isin(order >> (64 - known), inside)
                    values, order = values[chosen], order[chosen]
                found = _merged(order >> (64 - bits), np.ones(len(values), np.int64), values, values)
                if column in held:
                    found = _merged(*map(np.concatenate, zip(held[column], found)))
                held[column] = found
                if len(found[0]) > most_held:
                    yield rows(column, held.pop(column))
        for column, groups in held.items():
            yield rows(column, groups)

    return count


def _located(tables: dict[str, DataFrame], wanted: list[Wanted], known: int, bits: int,
             most_held: int) -> list:
    """The group of each wanted rank: its prefix, smallest and largest value and the values before it."""
    counted = []
    for table in dict.fromkeys(w.table for w in wanted):
        parents: dict[str, set[int]] = {}
        for w in wanted:
            if w.table == table:
                parents.setdefault(w.column, set()).add(w.parent)
        counter = _group_counter(table, {c: np.array(sorted(p)) for c, p in parents.items()}, known, bits,
                                 most_held)
        columns = [F.col(f"`{c}`") for c in parents]
        counted.append(tables[table].select(columns).mapInArrow(counter, GROUPS))
    groups = reduce(DataFrame.union, counted).groupBy("table", "column", "parent", "prefix").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    earlier = Window.partitionBy("table", "column", "parent").orderBy("prefix").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # A few ranks per column.
    ranks = tables[wanted[0].table].sparkSession.createDataFrame(
        wanted, "table string, column string, rank bigint, parent bigint, before bigint")
    return (groups.withColumn("upto", F.sum("n").over(earlier))
            .join(F.broadcast(ranks), ["table", "column", "parent"])
            .where("rank - before >= upto - n AND rank - before < upto")
            .selectExpr("table", "column", "rank", "prefix", "low", "high", "before + upto - n AS first",
                        "before + upto - 1 AS last").collect())


def exact_quantiles(tables: dict[str, DataFrame], counts: dict[tuple[str, str], int],
                    probs: tuple[float, ...], most_held: int = MOST_HELD) -> dict[tuple[str, str], list[float | None]]:
    """Quantiles by (table, column), interpolated linearly between the two nearest ranks.

    ``tables`` have columns of doubles, without NaN, and ``counts`` says how many values that are not
    NULL each column to look at has. A column without values has NULL quantiles. Only the wanted ranks
    come to the driver, two per quantile and column. A task hands on the groups of a column when it
    holds more than ``most_held``.
    """
    places = {key: [p * (n - 1) for p in probs] for key, n in counts.items() if n}
    wanted = sorted({Wanted(*key, rank) for key, found in places.items()
                     for place in found for rank in (floor(place), ceil(place))})
    values: dict[tuple[str, str, int], float] = {}
    known = 0
    for bits in BITS:
        if not wanted:
            break
        unsettled = []
        for g in _located(tables, wanted, known, bits, most_held):
            if g["rank"] == g["first"] or g["low"] == g["high"]:
                values[g["table"], g["column"], g["rank"]] = g["low"]
            elif g["rank"] == g["last"]:
                values[g["table"], g["column"], g["rank"]] = g["high"]
            else:
                unsettled.append(Wanted(g["table"], g["column"], g["rank"], g["prefix"], g["first"]))
        wanted, known = unsettled, bits

    def between(key: tuple[str, str], place: float) -> float:
        low, high = values[*key, floor(place)], values[*key, ceil(place)]
        return low if low == high else low + (high - low) * (place - floor(place))

    return {key: [between(key, p) for p in places[key]] if n else [None] * len(probs)
            for key, n in counts.items()}
