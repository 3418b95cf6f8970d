"""Publish the warehouse into a catalog namespace: dimension tables and fact views.

Publication passes the same rules as the versioned warehouse. Dimension tables are created
when absent; then days are appended, games are merged by their id, and teams are replaced,
so earlier days and games stay. The fact views are replaced. Views read repaired source tables published beside
the dimensions (``src_game``, ``src_other_stats``), so the view text is the whole
fact definition and the catalog alone can answer the facts.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.mart import FACT_MEASURES, append_missing, merge_upsert
from matchmart.plans.mart import BUILD_COLUMNS, build_mart, prepare_sources, refuse_violations
from matchmart.session import work_dir
from matchmart.sources.stage import stage

DEFAULT_NAMESPACE = "matchmart_mart"
DIMENSION_TABLES = ("team", "dim_date", "dim_game")
FACT_VIEWS = ("fact_game_team", "fact_other_stats_team", "fact_game_team_with_win")


def _side_struct(side: str, other: str, label: str, with_win: bool) -> str:
    fields = ["'game_id', g.game_id", "'game_date', d.game_date", "'date_key', d.date_key",
              f"'team_id', g.team_id_{side}", f"'side', '{label}'",
              f"'team_abbr', g.team_abbreviation_{side}", f"'team_name', g.team_name_{side}"]
    fields += [f"'{m}', g.{m}_{side}" for m in FACT_MEASURES]
    if with_win:
        fields.append(f"'opp_pts', g.pts_{other}")
    return "named_struct(" + ", ".join(fields) + ")"


def fact_game_team_view_sql(ns: str, with_win: bool = False) -> str:
    """View text of the team-game fact (optionally with opponent points and win flag)."""
    home = _side_struct("home", "away", "HOME", with_win)
    away = _side_struct("away", "home", "AWAY", with_win)
    extra = (", s.opp_pts, CAST(CASE WHEN s.pts > s.opp_pts THEN 1 WHEN s.pts < s.opp_pts THEN 0 "
             "END AS INT) AS win") if with_win else ""
    cols = ", ".join(f"s.{c}" for c in ["game_id", "game_date", "date_key", "team_id", "side",
                                        "team_abbr", "team_name", *FACT_MEASURES])
    return (f"SELECT {cols}{extra} FROM (SELECT inline(array({home}, {away})) "
            f"FROM {ns}.src_game g JOIN {ns}.dim_game d ON g.game_id = d.game_id) s "
            f"LEFT SEMI JOIN {ns}.team t ON s.team_id = t.team_id")


def fact_other_stats_view_sql(ns: str) -> str:
    def side(s: str, label: str) -> str:
        return (f"named_struct('game_id', o.game_id, 'game_date', d.game_date, 'date_key', "
                f"d.date_key, 'team_id', o.team_id_{s}, 'side', '{label}', 'turnovers', "
                f"o.team_turnovers_{s}, 'rebounds', o.team_rebounds_{s}, 'pts_off_turnovers', "
                f"o.pts_off_to_{s})")
    return (f"SELECT inline(array({side('home', 'HOME')}, {side('away', 'AWAY')})) "
            f"FROM {ns}.src_other_stats o JOIN {ns}.dim_game d ON o.game_id = d.game_id")


def _save_table(spark: SparkSession, df: DataFrame, ns: str, name: str, location: str) -> None:
    """Create ``ns.name`` if absent (at ``location``), then store ``df`` in it.

    ``dim_date`` gets the days it lacks; ``dim_game`` keeps games that ``df`` lacks; other
    tables are replaced.
    """
    full = f"{ns}.{name}"
    if not spark.catalog.tableExists(full):
        df.write.format("parquet").option("path", f"{location}/{name}").saveAsTable(full)
    elif name == "dim_date":
        new = stage(append_missing(spark.table(full), df, "date_key"), "new_days")
        new.select(*spark.table(full).columns).write.insertInto(full)
    else:
        if name == "dim_game":
            df = stage(merge_upsert(spark.table(full), df, "game_id"), "merged_games")
        # A table published earlier may hold columns that no view reads; they are left empty.
        stored = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in spark.table(full).schema]
        df.select(*stored).write.insertInto(full, overwrite=True)


def publish_mart_catalog(spark: SparkSession, raw_dir: str, location: str,
                         namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Build the warehouse from ``raw_dir`` and publish it under ``namespace``.

    Sources are read and published with the columns that dimensions, facts and rules need.
    Raises ``PublishRefused``, leaving the namespace as it was, when a rule is broken.
    Returns (name, kind, rows) for each published dimension table and fact view.
    """
    mart = build_mart(prepare_sources(spark, raw_dir, columns=BUILD_COLUMNS))
    try:
        refuse_violations(mart, f"{location}/checks")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
        tables = {"team": mart.sources["team"], "dim_date": mart.dim_date, "dim_game": mart.dim_game,
                  "src_game": mart.sources["game"], "src_other_stats": mart.sources["other_stats"]}
        for name, df in tables.items():
            _save_table(spark, df, namespace, name, location)
    finally:
        mart.release()
    views = {"fact_game_team": fact_game_team_view_sql(namespace),
             "fact_other_stats_team": fact_other_stats_view_sql(namespace),
             "fact_game_team_with_win": fact_game_team_view_sql(namespace, with_win=True)}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql}")
    rows = [(n, "table", spark.table(f"{namespace}.{n}").count()) for n in DIMENSION_TABLES]
    rows += [(n, "view", spark.table(f"{namespace}.{n}").count()) for n in FACT_VIEWS]
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def publish_mart_catalog_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the league of ``raw_dir`` under a namespace of its own."""
    namespace = f"{DEFAULT_NAMESPACE}_{crc32(raw_dir.rstrip('/').encode()):08x}"
    return publish_mart_catalog(spark, raw_dir, work_dir(spark, "catalog"), namespace)
