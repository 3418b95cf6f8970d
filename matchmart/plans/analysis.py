"""Analysis jobs over a raw folder: team metrics, composite score and business questions.

Each job takes (spark, raw_dir) and returns a lazy DataFrame. The analysis reads the
clean game table as delivered (not deduplicated, keys not repaired); the streak, standings
and head-to-head questions use games reduced to one row per game (and, for standings and
head-to-head, repaired team keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators import analytics as A
from matchmart.operators.keys import latest_per_key
from matchmart.operators.reshape import game_sides_long, team_games
from matchmart.plans.tables import clean_table_from


# Game columns the team metrics read. Every row those jobs keep holds a score or a team id.
METRIC_GAME_COLUMNS = ["game_id", "game_date", "season_id", "team_id_home", "team_id_away",
                       "pts_home", "pts_away", "wl_home", "wl_away", "fg_pct_home",
                       "fg_pct_away", "tov_home", "tov_away"]


def _game(spark, raw_dir, with_position=False, columns=METRIC_GAME_COLUMNS) -> DataFrame:
    return clean_table_from(spark, raw_dir, "game", with_position, columns, keep_unfilled=False)


def _team(spark, raw_dir) -> DataFrame:
    return clean_table_from(spark, raw_dir, "team")


def team_games_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Home and away sides of every game as team-game rows with win flag and year."""
    return team_games(_game(spark, raw_dir))


def game_sides_long_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every game row as two side rows, nothing dropped."""
    return game_sides_long(_game(spark, raw_dir, columns=None))


def team_metrics_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_metrics(team_games_job(spark, raw_dir))


def points_allowed_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.points_allowed(_game(spark, raw_dir))


def team_momentum_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_momentum(team_games_job(spark, raw_dir))


def team_volatility_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_volatility(team_games_job(spark, raw_dir))


def team_age_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_age(team_games_job(spark, raw_dir))


def team_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_summary(_game(spark, raw_dir), _team(spark, raw_dir))


def min_max_scale_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    scaled = A.min_max_scale(team_summary_job(spark, raw_dir))
    return scaled.select("team_id", *[f"{c}_scaled" for c in A.SCALED_METRICS])


def team_scorecard_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_scorecard(team_summary_job(spark, raw_dir))


def top_teams_by_score_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.top_teams_by_score(team_scorecard_job(spark, raw_dir))


def most_consistent_teams_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.most_consistent_teams(team_scorecard_job(spark, raw_dir))


def top_recent_winrate_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.top_recent_winrate(team_summary_job(spark, raw_dir))


def efficiency_proxies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.efficiency_proxies(team_summary_job(spark, raw_dir))


def age_winrate_correlation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    game = _game(spark, raw_dir)
    return A.age_winrate_correlation(A.team_summary(game, _team(spark, raw_dir)),
                                     A.team_age(team_games(game)))


def age_winrate_pairs_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Years in the league and win rate of every eligible team."""
    game = _game(spark, raw_dir)
    return A.age_winrate_pairs(A.team_summary(game, _team(spark, raw_dir)),
                               A.team_age(team_games(game)))


def home_advantage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.home_advantage(team_games_job(spark, raw_dir), _team(spark, raw_dir))


def scoring_trend_by_year_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.scoring_trend(team_games_job(spark, raw_dir))


def undrafted_player_count_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.undrafted_count(clean_table_from(spark, raw_dir, "common_player_info",
                                              columns=["draft_round"]))


def height_weight_pairs_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.height_weight_pairs(clean_table_from(
        spark, raw_dir, "common_player_info", columns=["player_id", "height", "weight"],
        keep_unfilled=False))


def longest_win_streaks_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    game = latest_per_key(_game(spark, raw_dir, with_position=True), "game_id")
    return A.longest_win_streaks(team_games(game), _team(spark, raw_dir))


def _warehouse_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    from matchmart.plans.mart import prepare_sources
    return prepare_sources(spark, raw_dir, ("game",), staged=False,
                           columns={"game": [*METRIC_GAME_COLUMNS, "season_type"]})["game"]


def team_season_standings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regular-season standings per season, from deduplicated, key-repaired games."""
    return A.season_standings(_warehouse_games(spark, raw_dir))


def head_to_head_record_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Games and wins between every pair of known teams, from deduplicated games."""
    return A.head_to_head(_warehouse_games(spark, raw_dir))
