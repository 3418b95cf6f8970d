"""Key repair and deduplication: unknown member, range and orphan remaps, legacy ids, latest row.

Lookups against the team dimension go through ``left_semi`` / left joins on the
distinct keys; Spark broadcasts the dimension when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join when it
is not, so no side is broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.sources.raw import SOURCE_FILE, SOURCE_ROW
from matchmart.sources.stage import stage

# Franchise ids span this range, both bounds included; anything else is not a franchise.
FRANCHISE_ID_MIN = 1610612737
FRANCHISE_ID_MAX = 1610612766
UNKNOWN_TEAM_ID = 0
# The row that stands for "no known team" in the team dimension.
UNKNOWN_TEAM = {"team_id": 0, "abbreviation": "UNK", "full_name": "Unknown Team", "city": "N/A"}


def ensure_unknown_member(team: DataFrame, key: str = "team_id",
                          member: dict | None = None) -> DataFrame:
    """Add the unknown team (id 0) when no row has that key; other rows unchanged."""
    member = member or UNKNOWN_TEAM
    spark = team.sparkSession
    fields = {f.name: f.dataType for f in team.schema.fields}
    candidate = spark.range(1).select(*[
        (F.lit(member[c]) if c in member else F.lit(None)).cast(fields[c]).alias(c)
        for c in team.columns])
    missing = candidate.join(team.select(key), key, "left_anti")
    return team.unionByName(missing)


def remap_out_of_range(df: DataFrame, cols: list[str], lo: int = FRANCHISE_ID_MIN,
                       hi: int = FRANCHISE_ID_MAX, unknown: int = UNKNOWN_TEAM_ID) -> DataFrame:
    """Keys that are NULL or outside [lo, hi] become ``unknown``; unknown itself is kept."""
    def fix(c: str) -> Column:
        k = F.col(c)
        return F.when(k.between(lo, hi) | (k == unknown), k).otherwise(F.lit(unknown)).cast("bigint")
    return df.withColumns({c: fix(c) for c in cols})


def remap_orphans(df: DataFrame, cols: list[str], dim: DataFrame, key: str = "team_id",
                  unknown: int = UNKNOWN_TEAM_ID) -> DataFrame:
    """Keys that are NULL or absent from ``dim[key]`` become ``unknown``.

    One left join per column against the distinct dimension keys; the dimension side
    is small, so Spark broadcasts it after checking its size.
    """
    keys = dim.select(F.col(key).alias("_dim_key")).distinct()
    out = df
    for c in cols:
        flag = f"_found_{c}"
        out = (out.join(keys.withColumn(flag, F.lit(True)),
                        F.col(c) == F.col("_dim_key"), "left").drop("_dim_key")
               .withColumn(c, F.when(F.col(flag), F.col(c)).otherwise(F.lit(unknown))
                           .cast("bigint")).drop(flag))
    return out


def remap_via_xref(df: DataFrame, cols: list[str], xref: DataFrame,
                   legacy: str = "legacy_team_id", current: str = "team_id") -> DataFrame:
    """Replace ids listed in ``xref`` with their current id; unlisted ids, NULL mappings stay."""
    mapping = (xref.filter(F.col(legacy).isNotNull() & F.col(current).isNotNull())
               .select(F.col(legacy).alias("_legacy"), F.col(current).alias("_current")))
    out = df
    for c in cols:
        out = (out.join(mapping, F.col(c) == F.col("_legacy"), "left")
               .withColumn(c, F.coalesce(F.col("_current"), F.col(c)))
               .drop("_legacy", "_current"))
    return out


def latest_per_key(df: DataFrame, key: str, order: list[str] | None = None,
                   keep_order: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the last row in ``order`` (storage order by default).

    ``order`` tells the rows of a key apart. Few keys repeat, so the whole rows are neither sorted nor
    shuffled for them: the key column alone shows which keys repeat, the last place of each of these is
    stored as a small table, and the rows are read once, leaving out those with a later one.
    """
    order = order or [SOURCE_FILE, SOURCE_ROW]
    place = F.struct(*order)
    keyed = df.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).count().where("count > 1")
    last = keyed.select(key, *order).join(repeated, key, "left_semi").groupBy(key).agg(F.max(place).alias("_last"))
    rows = keyed.join(stage(last, "last_places"), key, "left").where(F.coalesce(place == F.col("_last"), F.lit(True)))
    return rows.select(key, *[c for c in df.columns if c != key and (keep_order or c not in order)])
