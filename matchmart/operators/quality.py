"""Data-quality checks: row counts, key duplicates, NULL keys, orphans and coverage.

Each check is a global aggregate or an anti/semi join against the distinct parent
keys. Checks on one table are fused into a single aggregate pass; distinct counts
are planned by Spark as a two-level aggregation that de-duplicates map-side, so a
hot key never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows): one count per table, every table present, empty ones as 0."""
    return _union([df.agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows"))
                   for t, df in tables.items()])


def dup_rows_null_equal(cols: list[str]) -> Column:
    """Rows beyond the first per key value, NULL equal to NULL (keys 1,1,NULL,NULL -> 2)."""
    key = F.struct(*[F.col(c) for c in cols])
    return F.count(F.lit(1)) - F.count_distinct(key)


def dup_rows_null_counted(col: str) -> Column:
    """Rows minus distinct non-NULL key values, so every NULL counts (1,1,NULL,NULL -> 3)."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(col))


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def unmatched(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``col`` is NULL or absent from ``parent[key]`` (left anti join)."""
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def matched_flag(child: DataFrame, col: str, parent: DataFrame, key: str,
                 flag: str = "_matched") -> DataFrame:
    """Child rows with a boolean ``flag``: true when a non-NULL value has a parent row."""
    keys = (parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
            .distinct().withColumn(flag, F.lit(True)))
    return (child.join(keys, F.col(col) == F.col("_parent_key"), "left")
            .drop("_parent_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def pk_check(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table, key_column, dup_rows, ok); a missing key column gives NULL and not ok."""
    label = ",".join(cols)
    if not all(c in df.columns for c in cols):
        spark = df.sparkSession
        return spark.createDataFrame([(table, label, None, False)],
                                     "table string, key_column string, dup_rows bigint, ok boolean")
    return df.agg(F.lit(table).alias("table"), F.lit(label).alias("key_column"),
                  dup_rows_null_equal(cols).alias("dup_rows")
                  ).withColumn("ok", F.col("dup_rows") == 0)
