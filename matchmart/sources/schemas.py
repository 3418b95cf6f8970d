"""Declared schemas of the raw league tables, as the league delivers them.

Reading with a declared schema needs no look at the files beforehand, and a column that
changed its type is an error instead of a surprise further on.
"""

from __future__ import annotations

# Box-score figures of one side; whole-number counts are delivered as doubles too.
BOX_SCORE = ("fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb",
             "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts")


def _game_side(side: str, before_matchup: str = "", after_result: str = "") -> str:
    box = ", ".join(f"{c}_{side} double" for c in BOX_SCORE)
    return (f"team_id_{side} bigint, team_abbreviation_{side} string, team_name_{side} string, "
            f"{before_matchup}matchup_{side} string, wl_{side} string, {after_result}{box}, "
            f"plus_minus_{side} bigint, video_available_{side} bigint")


def _other_side(side: str, before_turnovers: str = "") -> str:
    return (f"team_id_{side} bigint, team_abbreviation_{side} string, team_city_{side} string, "
            f"pts_paint_{side} bigint, pts_2nd_chance_{side} bigint, pts_fb_{side} bigint, "
            f"largest_lead_{side} bigint, {before_turnovers}team_turnovers_{side} double, "
            f"total_turnovers_{side} double, team_rebounds_{side} double, pts_off_to_{side} double")


RAW_SCHEMAS = {
    "team": "id bigint, full_name string, abbreviation string, nickname string, city string, "
            "state string, year_founded double",
    "team_xref": "legacy_team_id bigint, team_id bigint, legacy_name string, first_season bigint, "
                 "last_season bigint",
    "player": "id bigint, full_name string, first_name string, last_name string, is_active bigint",
    "common_player_info":
        "person_id bigint, first_name string, last_name string, display_first_last string, "
        "birthdate string, school string, country string, height string, weight string, "
        "season_exp string, jersey string, position string, rosterstatus string, team_id bigint, "
        "team_name string, team_abbreviation string, team_city string, from_year bigint, "
        "to_year bigint, draft_year string, draft_round string, draft_number string",
    "game": "season_id bigint, "
            + _game_side("home", "game_id bigint, game_date string, ", "min bigint, ")
            + ", " + _game_side("away") + ", season_type string",
    "game_summary":
        "game_date_est string, game_sequence double, game_id bigint, game_status_id bigint, "
        "game_status_text string, gamecode string, home_team_id bigint, visitor_team_id bigint, "
        "season bigint, live_period bigint, live_pc_time string, "
        "natl_tv_broadcaster_abbreviation string, live_period_time_bcast string, wh_status bigint",
    "other_stats": "game_id bigint, league_id bigint, "
                   + _other_side("home", "lead_changes bigint, times_tied bigint, ")
                   + ", " + _other_side("away"),
}
