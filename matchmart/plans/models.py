"""Jobs that learn from all games: season ratings and what decides a game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.text import nan_to_null
from matchmart.operators import win_model
from matchmart.operators.keys import latest_per_key
from matchmart.operators.ratings import season_ratings
from matchmart.plans.mart import GAME_TEAM_COLUMNS, prepare_sources
from matchmart.plans.tables import clean_table_from
from matchmart.session import work_dir
from matchmart.sources.stage import stage

# The win model learns from seasons up to this one.
LAST_LEARNED_SEASON = 2014


def season() -> Column:
    """The year in which a game's season started: the last four digits of its season id."""
    return (F.col("season_id") % 10000).cast("long")


def season_strength_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each team's rating per season, over regular-season games between known teams."""
    columns = ["game_id", "season_id", "season_type", *GAME_TEAM_COLUMNS, "pts_home", "pts_away"]
    game = prepare_sources(spark, raw_dir, ("game",), staged=False, columns={"game": columns})["game"]
    margin = nan_to_null(F.col("pts_home")) - nan_to_null(F.col("pts_away"))
    counted = game.select(season().alias("season"), "season_type", *GAME_TEAM_COLUMNS, margin.alias("margin")).where(
        "season_type = 'Regular Season' AND margin IS NOT NULL AND team_id_home <> team_id_away"
        " AND team_id_home <> 0 AND team_id_away <> 0")
    return season_ratings(counted.selectExpr("season", (
        "inline(array(named_struct('team_id', team_id_home, 'opponent_id', team_id_away, 'margin', margin),"
        " named_struct('team_id', team_id_away, 'opponent_id', team_id_home, 'margin', -margin)))")))


def win_model_from_box_score(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Learn from past seasons how game figures decide games, and apply that to later seasons.

    Returns ``game_id``, ``season``, ``home_won`` and ``win_probability`` of the later games. How strongly
    each figure counts is written to ``<root>/figure_weights``.
    """
    columns = ["game_id", "season_id", *(f"{c}_{side}" for c in ("pts", *win_model.FIGURES) for side in ("home", "away"))]
    game = latest_per_key(clean_table_from(spark, raw_dir, "game", with_position=True, columns=columns,
                                           keep_unfilled=False), "game_id")
    decided = game.where("pts_home <> pts_away AND NOT isnan(pts_home) AND NOT isnan(pts_away)")
    rows = stage(decided.select("game_id", season().alias("season"), (F.col("pts_home") > F.col("pts_away")).cast(
        "int").alias("home_won"), *(lead.alias(f) for f, lead in win_model.leads().items())), "leads")
    model = win_model.fit(rows.where(F.col("season") <= LAST_LEARNED_SEASON), "home_won")
    model.table(spark).coalesce(1).write.mode("overwrite").parquet(f"{root}/figure_weights")
    return rows.where(F.col("season") > LAST_LEARNED_SEASON).select(
        "game_id", "season", "home_won", model.probability().alias("win_probability"))


def win_model_from_box_score_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return win_model_from_box_score(spark, raw_dir, work_dir(spark, "win_model"))
