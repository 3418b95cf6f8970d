"""Key audits and reference checks over the clean tables, before any repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators import quality as Q
from matchmart.plans.tables import clean_tables

# Primary key of each clean table, as the batch export checks it.
ETL_PRIMARY_KEYS = [("team", "team_id"), ("player", "player_id"),
                    ("common_player_info", "player_id"), ("game", "game_id")]
# Key column of each warehouse source table.
AUDIT_KEYS = [("team", "team_id"), ("player", "player_id"), ("common_player_info", "player_id"),
              ("game_summary", "game_id"), ("game", "game_id"), ("other_stats", "game_id")]
# (child table, column, parent table, key) for the clean tables' references.
ETL_FOREIGN_KEYS = [("common_player_info", "player_id", "player", "player_id"),
                    ("common_player_info", "team_id", "team", "team_id"),
                    ("game_summary", "game_id", "game", "game_id"),
                    ("game", "team_id_home", "team", "team_id"),
                    ("game", "team_id_away", "team", "team_id")]
COVERAGE_KEYS = [("game", "team_id_home", "team", "team_id"),
                 ("game", "team_id_away", "team", "team_id"),
                 ("other_stats", "team_id_home", "team", "team_id"),
                 ("other_stats", "team_id_away", "team", "team_id"),
                 ("common_player_info", "team_id", "team", "team_id"),
                 ("game_summary", "game_id", "game", "game_id"),
                 ("common_player_info", "player_id", "player", "player_id")]
TEAM_KEY_ORIGINS = [("game", "team_id_home"), ("game", "team_id_away"),
                    ("other_stats", "team_id_home"), ("other_stats", "team_id_away")]

_KEYED = ("team", "player", "common_player_info", "game", "game_summary", "other_stats")


def _union(parts):
    return reduce(DataFrame.unionByName, parts)


def _key_columns(table: str) -> list[str]:
    """The columns of a table that any check here looks at."""
    named = [*ETL_PRIMARY_KEYS, *AUDIT_KEYS, *TEAM_KEY_ORIGINS,
             *((child, column) for child, column, _, _ in (*ETL_FOREIGN_KEYS, *COVERAGE_KEYS))]
    return list(dict.fromkeys(column for t, column in named if t == table))


def _clean(spark, raw_dir):
    return clean_tables(spark, raw_dir, _KEYED, columns={t: _key_columns(t) for t in _KEYED})


def pk_duplicate_check(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([Q.pk_check(tables[t], t, [c]) for t, c in ETL_PRIMARY_KEYS])


def _reference_counts(tables: dict[str, DataFrame], refs) -> DataFrame:
    """(child, parent, rows, matched, unmatched) of each reference; every child is read once.

    ``refs`` lists (child, column, parent, key). A child's reference columns are flagged by
    left joins against the distinct parent keys, and one aggregate counts them all.
    """
    parts = []
    for child in dict.fromkeys(r[0] for r in refs):
        items = [r[1:] for r in refs if r[0] == child]
        df = tables[child].select(*dict.fromkeys(c for c, _, _ in items))
        for i, (col, parent, key) in enumerate(items):
            df = Q.matched_flag(df, col, tables[parent], key, f"_m{i}")
        wide = df.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(f"_m{i}").alias(f"_n{i}") for i in range(len(items))])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(f"{child}.{col}").alias("child"), F.lit(f"{parent}.{key}").alias("parent"),
                     F.col("rows"), F.col(f"_n{i}").alias("matched"),
                     (F.col("rows") - F.col(f"_n{i}")).alias("unmatched"))
            for i, (col, parent, key) in enumerate(items)]))))
    return _union(parts)


def fk_orphan_check(tables: dict[str, DataFrame]) -> DataFrame:
    return _reference_counts(tables, ETL_FOREIGN_KEYS).select(
        "child", "parent", "unmatched", (F.col("unmatched") == 0).alias("ok"))


def audit_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([tables[t].agg(F.lit(t).alias("table"),
                                 Q.dup_rows_null_counted(c).alias("duplicates"))
                   for t, c in AUDIT_KEYS])


def audit_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([tables[t].agg(F.lit(t).alias("table"), Q.null_count(c).alias("nulls"))
                   for t, c in AUDIT_KEYS])


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(origin, team_id, n) for unmatched team keys; each child table is scanned once.

    Both key columns of a table are unpivoted into (origin, team_id) rows, anti-joined
    with the team keys, and counted per origin and value (NULL is one group).
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in TEAM_KEY_ORIGINS):
        cols = [c for t, c in TEAM_KEY_ORIGINS if t == table]
        long = tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("origin"), F.col(c).alias("team_id"))
            for c in cols])))
        parts.append(Q.unmatched(long, "team_id", tables["team"], "team_id")
                     .groupBy("origin", "team_id").agg(F.count(F.lit(1)).alias("n")))
    return _union(parts)


def fk_coverage(tables: dict[str, DataFrame], minimum: float = 0.98) -> DataFrame:
    share = F.try_divide(F.col("matched").cast("double"), F.col("rows").cast("double"))
    return _reference_counts(tables, COVERAGE_KEYS).select(
        "child", "parent", "rows", "matched", share.alias("coverage"),
        F.coalesce(share >= minimum, F.lit(False)).alias("ok"))


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(check, table, column, n) for duplicate, NULL and orphan counts, zeros included.

    Each table is read once: its key's duplicate and NULL counts and the orphan counts
    of its team-key columns (flagged by left joins against the team keys) come out of
    a single aggregate.
    """
    parts = []
    orphan_cols: dict[str, list[str]] = {}
    for t, c in TEAM_KEY_ORIGINS:
        orphan_cols.setdefault(t, []).append(c)
    for t, key in AUDIT_KEYS:
        cols = orphan_cols.get(t, [])
        df = tables[t].select(key, *[c for c in cols if c != key])
        for c in cols:
            df = Q.matched_flag(df, c, tables["team"], "team_id", f"_ok_{c}")
        aggs = [Q.dup_rows_null_counted(key).alias("dup"), Q.null_count(key).alias("nul")]
        aggs += [F.count_if(~F.col(f"_ok_{c}")).alias(f"orph_{c}") for c in cols]
        entries = [F.struct(F.lit("duplicate").alias("check"), F.lit(t).alias("table"),
                            F.lit(key).alias("column"), F.col("dup").alias("n")),
                   F.struct(F.lit("null").alias("check"), F.lit(t).alias("table"),
                            F.lit(key).alias("column"), F.col("nul").alias("n"))]
        entries += [F.struct(F.lit("orphan").alias("check"), F.lit(t).alias("table"),
                             F.lit(c).alias("column"), F.col(f"orph_{c}").alias("n")) for c in cols]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return _union(parts)


def pk_duplicate_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pk_duplicate_check(_clean(spark, raw_dir))


def fk_orphan_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fk_orphan_check(_clean(spark, raw_dir))


def audit_duplicate_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audit_duplicate_keys(_clean(spark, raw_dir))


def audit_null_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audit_null_keys(_clean(spark, raw_dir))


def orphan_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orphan_key_report(_clean(spark, raw_dir))


def fk_coverage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fk_coverage(_clean(spark, raw_dir))


def key_audit_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return key_audit(_clean(spark, raw_dir))
