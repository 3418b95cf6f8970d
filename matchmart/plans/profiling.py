"""Profiling jobs over the clean tables as the batch export publishes them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators import profiling as P
from matchmart.plans.tables import clean_tables

# Large tables that get the sketch-based numeric profile.
LARGE_TABLES = ("game", "game_summary", "other_stats")


def _tables(spark, raw_dir, tables=None):
    return clean_tables(spark, raw_dir) if tables is None else clean_tables(spark, raw_dir, tables)


def profile_shape_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_shape)


def profile_nulls_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_nulls)


def profile_numeric_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_numeric_tables(_tables(spark, raw_dir))


def profile_numeric_approx_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir, LARGE_TABLES), P.profile_numeric_approx)


def profile_histogram_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_histogram)


def profile_year_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_year_counts)


def profile_id_duplicates_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_id_duplicates)


def profile_top_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return P.profile_all(_tables(spark, raw_dir), P.profile_top_values)


def table_profile_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every profile of every table as one long report.

    Columns: section, table, column, item (bin, rank, value or type, as text) and
    metric / value pairs, so one table holds shape, NULL shares, numeric summaries,
    histograms, year counts, key duplicates and top values.
    """
    def longform(df: DataFrame, section: str, column, item, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), "table",
                         (column if column is not None else F.lit(None)).cast("string").alias("column"),
                         (item if item is not None else F.lit(None)).cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                     F.col(m).cast("double").alias("value"))
                                            for m in metrics])))

    parts = [
        longform(P.profile_all(tables, P.profile_shape), "shape", None, F.col("type"),
                 ["rows", "cols", "n_columns"]),
        longform(P.profile_all(tables, P.profile_nulls), "nulls", F.col("column"), F.col("rank"),
                 ["nulls", "null_pct"]),
        longform(P.profile_numeric_tables(tables), "numeric", F.col("column"), None,
                 ["n", "mean", "std", "min", "q25", "q50", "q75", "max", "missing_pct"]),
        longform(P.profile_all(tables, P.profile_histogram), "histogram", F.col("column"),
                 F.col("bin"), ["lower", "upper", "n"]),
        longform(P.profile_all(tables, P.profile_year_counts), "year_counts", F.col("column"),
                 F.col("value"), ["n"]),
        longform(P.profile_all(tables, P.profile_id_duplicates), "id_duplicates",
                 F.col("id_columns"), None, ["dup_rows"]),
        longform(P.profile_all(tables, P.profile_top_values), "top_values", F.col("column"),
                 F.concat_ws(":", F.col("rank").cast("string"), F.col("value")), ["n"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_profile_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_profile_report(_tables(spark, raw_dir))
