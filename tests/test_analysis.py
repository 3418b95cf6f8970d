"""Analysis jobs against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from matchmart.plans import analysis, analysis_sql
from tests.compare import assert_same

CASES = [
    ("team_games_job", "TEAM_GAMES_SQL"),
    ("game_sides_long_job", "GAME_SIDES_LONG_SQL"),
    ("team_metrics_job", "TEAM_METRICS_SQL"),
    ("points_allowed_job", "POINTS_ALLOWED_SQL"),
    ("team_momentum_job", "TEAM_MOMENTUM_SQL"),
    ("team_volatility_job", "TEAM_VOLATILITY_SQL"),
    ("team_age_job", "TEAM_AGE_SQL"),
    ("team_summary_job", "TEAM_SUMMARY_SQL"),
    ("min_max_scale_job", "MIN_MAX_SCALE_SQL"),
    ("team_scorecard_job", "TEAM_SCORECARD_SQL"),
    ("top_teams_by_score_job", "TOP_TEAMS_BY_SCORE_SQL"),
    ("most_consistent_teams_job", "MOST_CONSISTENT_TEAMS_SQL"),
    ("top_recent_winrate_job", "TOP_RECENT_WINRATE_SQL"),
    ("efficiency_proxies_job", "EFFICIENCY_PROXIES_SQL"),
    ("age_winrate_correlation_job", "AGE_WINRATE_CORRELATION_SQL"),
    ("age_winrate_pairs_job", "AGE_WINRATE_PAIRS_SQL"),
    ("home_advantage_job", "HOME_ADVANTAGE_SQL"),
    ("scoring_trend_by_year_job", "SCORING_TREND_BY_YEAR_SQL"),
    ("undrafted_player_count_job", "UNDRAFTED_PLAYER_COUNT_SQL"),
    ("height_weight_pairs_job", "HEIGHT_WEIGHT_PAIRS_SQL"),
    ("longest_win_streaks_job", "LONGEST_WIN_STREAKS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_dir
    d = data_dir(folder)
    assert_same(getattr(analysis, job)(spark, d), getattr(analysis_sql, sql), d)
