"""Warehouse build: prepare source tables, dimensions, facts, checks and publication.

``prepare_sources`` reduces every keyed table to its latest row per key, adds the
unknown team and repairs team keys. ``build_mart`` composes the dimensions and
facts; ``publish_mart`` gates the write on the constraint rules of the published
tables and writes a complete new version, so a refused or failed build leaves the
earlier publication untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators import keys as K
from matchmart.operators import mart as M
from matchmart.plans.tables import clean_table_from, clean_tables
from matchmart.session import work_dir
from matchmart.sources import versioned
from matchmart.sources.raw import drop_position
from matchmart.sources.stage import concurrently, drop_staged, stage, stage_all

# Natural key of each keyed source table.
SOURCE_KEYS = {"game": "game_id", "game_summary": "game_id", "other_stats": "game_id",
               "player": "player_id", "common_player_info": "player_id"}
GAME_TEAM_COLUMNS = ["team_id_home", "team_id_away"]


def repair_game_team_keys(df: DataFrame, team: DataFrame) -> DataFrame:
    """Range rule, then absence rule: both send a team id to the unknown team 0."""
    return K.remap_orphans(K.remap_out_of_range(df, GAME_TEAM_COLUMNS), GAME_TEAM_COLUMNS, team)


def prepare_sources(spark: SparkSession, raw_dir: str, tables=tuple(SOURCE_KEYS),
                    dedupe: bool = True, staged: bool = True,
                    columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Clean tables as the warehouse build reads them (deduplicated, team 0, keys repaired).

    ``team`` is always included. With ``staged`` each prepared table is written once
    to the shared checkpoint folder, because dimensions, facts and the checks read
    it again; jobs that read each once leave it out. ``columns`` limits the tables it names
    to what the caller needs. Deduplication drops rows without a key in any case.
    """
    clean = clean_tables(spark, raw_dir, tuple(tables) + ("team",), True, columns, not dedupe,
                         SOURCE_KEYS if dedupe else None)
    out = concurrently({
        table: partial(K.latest_per_key, df, SOURCE_KEYS[table]) if table in SOURCE_KEYS and dedupe
        else partial(drop_position, df) for table, df in clean.items()})
    team = K.ensure_unknown_member(out["team"])
    if staged:
        team = stage(team, "team")
    out["team"] = team
    for table in ("game", "other_stats"):
        if table in out:
            out[table] = repair_game_team_keys(out[table], team)
    if "common_player_info" in out:
        out["common_player_info"] = K.remap_orphans(out["common_player_info"], ["team_id"], team)
    if staged:
        keys = {t: SOURCE_KEYS[t] for t in out if t in SOURCE_KEYS} if dedupe else None
        out.update(stage_all({t: df for t, df in out.items() if t != "team"}, bucket_by=keys))
    return out


@dataclass
class Mart:
    sources: dict[str, DataFrame]
    dim_date: DataFrame
    dim_game: DataFrame
    fact_game_team: DataFrame
    fact_other_stats_team: DataFrame
    fact_game_team_with_win: DataFrame

    def release(self) -> None:
        """Remove the staged tables behind this warehouse, once its results are stored."""
        drop_staged(*self.sources.values(), self.dim_game)

    def tables(self) -> dict[str, DataFrame]:
        return {**self.sources, "dim_date": self.dim_date, "dim_game": self.dim_game,
                "fact_game_team": self.fact_game_team}


def build_mart(sources: dict[str, DataFrame], staged: bool = True) -> Mart:
    """Dimensions and facts over prepared sources; facts whose source is absent are None.

    With ``staged`` the game dimension, which every fact joins and several rules check,
    is written once bucketed on game_id, like the staged game sources it joins.
    """
    summary = sources["game_summary"]
    dgame = M.dim_game(summary)
    if staged:
        dgame = stage(dgame, "dim_game", bucket_by="game_id")
    game, other = sources.get("game"), sources.get("other_stats")
    return Mart(
        sources=sources,
        dim_date=M.dim_date(summary),
        dim_game=dgame,
        fact_game_team=M.fact_game_team(game, dgame, sources["team"]) if game else None,
        fact_other_stats_team=M.fact_other_stats_team(other, dgame) if other else None,
        fact_game_team_with_win=(M.fact_game_team(game, dgame, sources["team"], with_win=True)
                                 if game else None))


def refuse_violations(mart: Mart, root: str) -> None:
    """Raise ``PublishRefused`` when a rule on a published table has violations.

    Rules on source tables alone are reported, not blocking. Every rule's result is stored
    under ``root``, also when the tables are refused.
    """
    path = versioned.write_version(M.constraint_check(mart.tables()), f"{root}/constraint_check")
    M.require_rules(mart.dim_game.sparkSession.read.parquet(path))


def publish_mart(mart: Mart, root: str) -> dict[str, str]:
    """Check the rules, then write every published table as a new version under ``root``.

    Refused tables are not written. Returns the path of each published table.
    """
    refuse_violations(mart, root)
    outputs = {"team": mart.sources["team"], "dim_date": mart.dim_date, "dim_game": mart.dim_game,
               "fact_game_team": mart.fact_game_team,
               "fact_other_stats_team": mart.fact_other_stats_team,
               "fact_game_team_with_win": mart.fact_game_team_with_win}
    return concurrently({name: partial(versioned.write_version, df, f"{root}/{name}")
                         for name, df in outputs.items()})


# ---------------------------------------------------------------- jobs

DIMENSION_COLUMNS = ["game_id", "game_date_est", "game_status_id", "game_status_text"]
# What the facts read of each source.
FACT_SOURCE_COLUMNS = {
    "game_summary": DIMENSION_COLUMNS,
    "game": ["game_id", *(f"{c}_{side}" for side in ("home", "away") for c in (
        "team_id", "team_abbreviation", "team_name", *M.FACT_MEASURES))],
    "other_stats": ["game_id", *(f"{c}_{side}" for side in ("home", "away") for c in (
        "team_id", "team_turnovers", "team_rebounds", "pts_off_to"))],
}
# What the whole build reads: the same, and the keys that the rules check.
BUILD_COLUMNS = FACT_SOURCE_COLUMNS | {"player": ["player_id"], "common_player_info": ["player_id", "team_id"]}


def _summary(spark, raw_dir, columns=DIMENSION_COLUMNS) -> DataFrame:
    return clean_table_from(spark, raw_dir, "game_summary", columns=columns)


def _fact_mart(spark, raw_dir, source: str) -> Mart:
    """The facts of one source, which they read once; only the game dimension is staged."""
    return build_mart(prepare_sources(spark, raw_dir, (source, "game_summary"), staged=False,
                                      columns=FACT_SOURCE_COLUMNS))


def dim_date_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.dim_date(_summary(spark, raw_dir))


def dim_game_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.dim_game(_summary(spark, raw_dir))


def fact_game_team_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fact_mart(spark, raw_dir, "game").fact_game_team


def fact_other_stats_team_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fact_mart(spark, raw_dir, "other_stats").fact_other_stats_team


def fact_game_team_with_win_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fact_mart(spark, raw_dir, "game").fact_game_team_with_win


def metric_win_impact_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How points, shooting, rebounds and other figures go with winning, for each team."""
    return M.metric_win_impact(fact_game_team_with_win_job(spark, raw_dir))


def fact_team_game_long_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    other = K.latest_per_key(clean_table_from(spark, raw_dir, "other_stats", with_position=True),
                             "game_id")
    return M.fact_team_game_long(other)


def fact_grain_violations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Grain check over the fact built from games as delivered (not deduplicated)."""
    sources = prepare_sources(spark, raw_dir, ("game_summary",), staged=False,
                              columns=FACT_SOURCE_COLUMNS)
    team = sources["team"]
    game = repair_game_team_keys(clean_table_from(
        spark, raw_dir, "game", columns=FACT_SOURCE_COLUMNS["game"]), team)
    fact = M.fact_game_team(game, M.dim_game(sources["game_summary"]), team)
    return M.grain_violations(fact)


def negative_points_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.metric_violations(fact_game_team_job(spark, raw_dir))


def season_date_violations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.season_date_violations(_summary(spark, raw_dir, ["game_id", "season", "game_date_est"]))


def team_year_kpis_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.team_year_kpis(fact_game_team_with_win_job(spark, raw_dir))


def constraint_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.constraint_check(build_mart(prepare_sources(spark, raw_dir, columns=BUILD_COLUMNS)).tables())


def orphan_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows whose team keys still miss the team table after repair (all zero when sound).

    Both key columns of a table are flagged against the team keys in one pass.
    """
    from matchmart.operators.quality import matched_flag
    sources = prepare_sources(spark, raw_dir, ("game", "other_stats"), dedupe=False, staged=False,
                              columns=dict.fromkeys(("game", "other_stats"), GAME_TEAM_COLUMNS))
    team = sources["team"]
    parts = []
    for table, prefix in (("game", "gf"), ("other_stats", "os")):
        flagged = sources[table].select(*GAME_TEAM_COLUMNS)
        for c in GAME_TEAM_COLUMNS:
            flagged = matched_flag(flagged, c, team, "team_id", f"_ok_{c}")
        counts = flagged.agg(*[F.count_if(~F.col(f"_ok_{c}")).alias(c) for c in GAME_TEAM_COLUMNS])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(f"{prefix}_{c.rsplit('_', 1)[1]}").alias("check"),
                     F.col(c).alias("orphans")) for c in GAME_TEAM_COLUMNS]))))
    return parts[0].unionByName(parts[1])


def star_schema_build(spark: SparkSession, raw_dir: str, mart_root: str) -> DataFrame:
    """Audit, build, check and publish the warehouse under ``mart_root``.

    The key audit and the results of all rules are stored there as well. Returns the
    published with-win fact, read back from the publication.
    """
    from matchmart.plans.quality import key_audit_report_job
    versioned.write_version(key_audit_report_job(spark, raw_dir), f"{mart_root}/key_audit")
    mart = build_mart(prepare_sources(spark, raw_dir, columns=BUILD_COLUMNS))
    try:
        paths = publish_mart(mart, mart_root)
    finally:
        mart.release()
    return spark.read.parquet(paths["fact_game_team_with_win"])


def star_schema_build_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_schema_build(spark, raw_dir, work_dir(spark, "mart"))


def player_career_span_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasons spanned by each player's latest profile, and whether its team is a known one."""
    sources = prepare_sources(spark, raw_dir, ("common_player_info",), staged=False, columns={
        "common_player_info": ["player_id", "from_year", "to_year", "team_id"]})
    return sources["common_player_info"].select(
        "player_id", "from_year", "to_year", (F.col("to_year") - F.col("from_year")).alias("span_years"),
        "team_id", (F.col("team_id") != 0).alias("team_resolved"))


def append_dimension(spark: SparkSession, path: str, source: DataFrame, key: str) -> int:
    """Append to the stored dimension at ``path`` only rows whose ``key`` is new.

    Existing files are never touched (an append adds new files), so existing rows keep
    their values; running the append again adds nothing. Returns the rows added.
    """
    stored = spark.read.parquet(path)
    new_rows = M.append_missing(stored, source.select(*stored.columns), key)
    new_rows = stage(new_rows, "dimension_append")
    added = new_rows.count()
    if added:
        new_rows.write.mode("append").parquet(path)
    return added


def upsert_dimension(spark: SparkSession, root: str, source: DataFrame, key: str) -> str:
    """Merge ``source`` into the versioned dimension at ``root``: overwrite matches, insert new.

    Nothing is deleted. The merge refuses (writing nothing) when the source repeats a
    key with differing rows. The merged table is written as a new version.
    """
    conflicts = (source.groupBy(key).agg(F.count_distinct(F.struct(*source.columns)).alias("n"))
                 .filter(F.col("n") > 1).limit(1).count())
    if conflicts:
        raise ValueError(f"upsert refused: source repeats {key} with differing rows")
    current = versioned.read_current(spark, root)
    merged = M.merge_upsert(current, source.dropDuplicates(), key)
    return versioned.write_version(merged, root)


def dim_game_from(spark: SparkSession, raw_dir: str) -> DataFrame:
    return M.dim_game(_summary(spark, raw_dir))
