"""Reference SQL for the analysis jobs, used by the tests as an independent oracle.

Written for DuckDB over the raw tables registered as views under their own names;
each constant restates what one job returns, from the raw text up.
"""

# The clean game table the analysis reads: trimmed text, token NULLs, parsed dates, NaN as NULL.
_CLEAN_GAME = r"""
clean_game AS (
  SELECT game_id, season_id,
         CASE WHEN regexp_full_match(trim(game_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(trim(game_date) AS TIMESTAMP) END AS game_date,
         team_id_home, team_id_away,
         NULLIF(NULLIF(trim(wl_home), ''), 'NULL') AS wl_home,
         NULLIF(NULLIF(trim(wl_away), ''), 'NULL') AS wl_away,
         CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS pts_home,
         CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pts_away,
         CASE WHEN isnan(fg_pct_home) THEN NULL ELSE fg_pct_home END AS fg_pct_home,
         CASE WHEN isnan(fg_pct_away) THEN NULL ELSE fg_pct_away END AS fg_pct_away,
         CASE WHEN isnan(tov_home) THEN NULL ELSE tov_home END AS tov_home,
         CASE WHEN isnan(tov_away) THEN NULL ELSE tov_away END AS tov_away
  FROM game
)"""

_TEAM_GAMES = _CLEAN_GAME + r""",
team_games AS (
  SELECT game_id, game_date, season_id, team_id_home AS team_id, pts_home AS pts,
         coalesce(wl_home = 'W', false) AS win, fg_pct_home AS fg_pct, tov_home AS tov,
         1 AS is_home, CAST(year(game_date) AS INTEGER) AS year
  FROM clean_game WHERE pts_home IS NOT NULL
  UNION ALL
  SELECT game_id, game_date, season_id, team_id_away, pts_away,
         coalesce(wl_away = 'W', false), fg_pct_away, tov_away, 0,
         CAST(year(game_date) AS INTEGER)
  FROM clean_game WHERE pts_away IS NOT NULL
)"""

_CLEAN_TEAM = r"""
clean_team AS (
  SELECT id AS team_id, NULLIF(trim(full_name), '') AS full_name,
         NULLIF(trim(abbreviation), '') AS abbreviation
  FROM team
)"""

_SUMMARY = _TEAM_GAMES + "," + _CLEAN_TEAM + r""",
latest AS (SELECT max(year) AS y FROM team_games),
metrics AS (
  SELECT team_id, count(DISTINCT game_id) AS games, avg(win::INT::DOUBLE) AS winrate,
         avg(pts) AS ppg, avg(fg_pct) AS fg_pct, avg(tov) AS tov,
         avg(CASE WHEN year >= (SELECT y FROM latest) - 10 THEN win::INT::DOUBLE END) AS winrate_recent,
         stddev_samp(pts) AS ppg_std, stddev_samp(win::INT::DOUBLE) AS win_std
  FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id
),
allowed AS (
  SELECT team_id, avg(opp) AS opp_pts FROM (
    SELECT team_id_home AS team_id, pts_away AS opp FROM clean_game
    UNION ALL SELECT team_id_away, pts_home FROM clean_game) WHERE team_id IS NOT NULL
  GROUP BY team_id
),
summary AS (
  SELECT m.team_id, t.full_name, t.abbreviation, m.games, m.winrate, m.ppg, m.fg_pct, m.tov,
         a.opp_pts, m.winrate_recent, m.winrate_recent - m.winrate AS momentum,
         m.ppg_std, m.win_std
  FROM metrics m JOIN clean_team t USING (team_id) LEFT JOIN allowed a USING (team_id)
  WHERE t.full_name IS NOT NULL AND t.abbreviation IS NOT NULL AND m.winrate IS NOT NULL
    AND m.ppg IS NOT NULL AND m.fg_pct IS NOT NULL AND m.tov IS NOT NULL AND m.games > 10
)"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN max({c}) OVER () <> min({c}) OVER () THEN ({c} - min({c}) OVER ()) / "
            f"(max({c}) OVER () - min({c}) OVER ()) END AS {c}_scaled")


_SCALED = _SUMMARY + ",\nscaled AS (SELECT *, " + ", ".join(
    _scaled(c) for c in ("winrate", "momentum", "fg_pct", "opp_pts", "ppg_std", "win_std")
) + " FROM summary)"

_SCORECARD = _SCALED + r""",
scored AS (
  SELECT *, (ppg_std_scaled + win_std_scaled) / 2 AS consistency_scaled FROM scaled
),
scorecard AS (
  SELECT team_id, full_name, abbreviation, games, winrate, ppg, fg_pct, tov, opp_pts,
         winrate_recent, momentum, ppg_std, win_std, consistency_scaled,
         0.4 * winrate_scaled + 0.2 * momentum_scaled + 0.2 * fg_pct_scaled
           + 0.1 * (1 - opp_pts_scaled) + 0.1 * (1 - consistency_scaled) AS performance_score
  FROM scored
)"""

TEAM_GAMES_SQL = "WITH" + _TEAM_GAMES + "\nSELECT * FROM team_games"

GAME_SIDES_LONG_SQL = r"""
WITH g AS (
  SELECT game_id, season_id,
         CASE WHEN regexp_full_match(trim(game_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(trim(game_date) AS TIMESTAMP) END AS game_date,
         NULLIF(trim(season_type), '') AS season_type, *
  FROM game
)
SELECT game_id, season_id, game_date, season_type, 'home' AS side, team_id_home AS team_id,
       NULLIF(trim(team_abbreviation_home), '') AS team_abbreviation,
       NULLIF(trim(team_name_home), '') AS team_name, NULLIF(trim(matchup_home), '') AS matchup,
       NULLIF(trim(wl_home), '') AS wl, pts_home AS pts, reb_home AS reb, ast_home AS ast,
       plus_minus_home AS plus_minus
FROM g
UNION ALL
SELECT game_id, season_id, game_date, season_type, 'away', team_id_away,
       NULLIF(trim(team_abbreviation_away), ''), NULLIF(trim(team_name_away), ''),
       NULLIF(trim(matchup_away), ''), NULLIF(trim(wl_away), ''), pts_away, reb_away, ast_away,
       plus_minus_away
FROM g"""

TEAM_METRICS_SQL = "WITH" + _TEAM_GAMES + r"""
SELECT team_id, count(DISTINCT game_id) AS games, avg(win::INT::DOUBLE) AS winrate,
       avg(pts) AS ppg, avg(fg_pct) AS fg_pct, avg(tov) AS tov
FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id"""

POINTS_ALLOWED_SQL = "WITH" + _CLEAN_GAME + r"""
SELECT team_id, avg(opp) AS opp_pts FROM (
  SELECT team_id_home AS team_id, pts_away AS opp FROM clean_game
  UNION ALL SELECT team_id_away, pts_home FROM clean_game)
WHERE team_id IS NOT NULL GROUP BY team_id"""

TEAM_MOMENTUM_SQL = "WITH" + _TEAM_GAMES + r""",
latest AS (SELECT max(year) AS y FROM team_games),
r AS (
  SELECT team_id, avg(win::INT::DOUBLE) AS winrate,
         avg(CASE WHEN year >= (SELECT y FROM latest) - 10 THEN win::INT::DOUBLE END) AS winrate_recent
  FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id)
SELECT team_id, winrate, winrate_recent, winrate_recent - winrate AS momentum FROM r"""

TEAM_VOLATILITY_SQL = "WITH" + _TEAM_GAMES + r"""
SELECT team_id, stddev_samp(pts) AS ppg_std, stddev_samp(win::INT::DOUBLE) AS win_std
FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id"""

TEAM_AGE_SQL = "WITH" + _TEAM_GAMES + r""",
latest AS (SELECT max(year) AS y FROM team_games)
SELECT team_id, CAST(min(year) AS INTEGER) AS first_year,
       CAST((SELECT y FROM latest) - min(year) AS INTEGER) AS age
FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id HAVING min(year) IS NOT NULL"""

TEAM_SUMMARY_SQL = "WITH" + _SUMMARY + "\nSELECT * FROM summary"

MIN_MAX_SCALE_SQL = "WITH" + _SCALED + r"""
SELECT team_id, winrate_scaled, momentum_scaled, fg_pct_scaled, opp_pts_scaled, ppg_std_scaled,
       win_std_scaled FROM scaled"""

TEAM_SCORECARD_SQL = "WITH" + _SCORECARD + r"""
SELECT *, CAST(row_number() OVER (ORDER BY performance_score DESC NULLS LAST, team_id) AS INTEGER)
       AS rank FROM scorecard"""

TOP_TEAMS_BY_SCORE_SQL = "WITH" + _SCORECARD + r"""
SELECT CAST(row_number() OVER (ORDER BY performance_score DESC NULLS LAST, team_id) AS INTEGER)
       AS rank, team_id, full_name, abbreviation, winrate, ppg, performance_score
FROM scorecard ORDER BY rank LIMIT 10"""

MOST_CONSISTENT_TEAMS_SQL = "WITH" + _SCORECARD + r"""
SELECT CAST(row_number() OVER (ORDER BY consistency_scaled ASC NULLS LAST, team_id) AS INTEGER)
       AS rank, team_id, full_name, ppg_std, win_std, consistency_scaled
FROM scorecard ORDER BY rank LIMIT 10"""

TOP_RECENT_WINRATE_SQL = "WITH" + _SUMMARY + r"""
SELECT CAST(row_number() OVER (ORDER BY winrate_recent DESC NULLS LAST, team_id) AS INTEGER)
       AS rank, team_id, full_name, abbreviation, winrate_recent, ppg
FROM summary ORDER BY rank LIMIT 10"""

EFFICIENCY_PROXIES_SQL = "WITH" + _SUMMARY + r"""
SELECT team_id, full_name, fg_pct - tov / 100 AS off_eff, -opp_pts AS def_eff FROM summary"""

AGE_WINRATE_PAIRS_SQL = "WITH" + _SUMMARY + r""",
ages AS (
  SELECT team_id, (SELECT y FROM latest) - min(year) AS age FROM team_games
  WHERE team_id IS NOT NULL GROUP BY team_id HAVING min(year) IS NOT NULL)
SELECT team_id, s.full_name, a.age, s.winrate FROM summary s JOIN ages a USING (team_id)
WHERE a.age IS NOT NULL AND s.winrate IS NOT NULL"""

AGE_WINRATE_CORRELATION_SQL = "WITH" + _SUMMARY + r""",
ages AS (
  SELECT team_id, (SELECT y FROM latest) - min(year) AS age FROM team_games
  WHERE team_id IS NOT NULL GROUP BY team_id HAVING min(year) IS NOT NULL),
pairs AS (
  SELECT CAST(a.age AS DOUBLE) AS x, s.winrate AS y FROM summary s JOIN ages a USING (team_id)
  WHERE a.age IS NOT NULL AND s.winrate IS NOT NULL)
SELECT count(*) AS teams,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y))))
       END AS correlation
FROM pairs"""

HOME_ADVANTAGE_SQL = "WITH" + _TEAM_GAMES + "," + _CLEAN_TEAM + r""",
rates AS (
  SELECT team_id, avg(CASE WHEN is_home = 1 THEN win::INT::DOUBLE END) AS home_wr,
         avg(CASE WHEN is_home = 0 THEN win::INT::DOUBLE END) AS away_wr
  FROM team_games WHERE team_id IS NOT NULL GROUP BY team_id),
named AS (
  SELECT r.team_id, t.full_name, t.abbreviation, home_wr, away_wr, home_wr - away_wr AS home_edge
  FROM rates r JOIN clean_team t USING (team_id) WHERE t.full_name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY home_edge DESC NULLS LAST, team_id) AS INTEGER) AS rank,
       team_id, full_name, abbreviation, home_wr, away_wr, home_edge
FROM named ORDER BY rank LIMIT 10"""

SCORING_TREND_BY_YEAR_SQL = "WITH" + _TEAM_GAMES + r"""
SELECT year, avg(pts) AS avg_pts, count(*) AS team_games FROM team_games
WHERE year IS NOT NULL GROUP BY year"""

_CLEAN_PLAYER_INFO = r"""
info AS (
  SELECT person_id AS player_id,
         CASE WHEN regexp_replace(draft_round, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
                   IN ('', 'None', 'NULL', 'nan', 'NaN') THEN NULL
              ELSE regexp_replace(draft_round, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS draft_round,
         CASE WHEN regexp_replace(height, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
                   IN ('', 'None', 'NULL', 'nan', 'NaN') THEN NULL
              ELSE regexp_replace(height, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS height,
         CASE WHEN regexp_replace(weight, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
                   IN ('', 'None', 'NULL', 'nan', 'NaN') THEN NULL
              ELSE regexp_replace(weight, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS weight
  FROM common_player_info
)"""

UNDRAFTED_PLAYER_COUNT_SQL = "WITH" + _CLEAN_PLAYER_INFO + r"""
SELECT count(*) FILTER (WHERE draft_round IS NULL OR TRY_CAST(draft_round AS DOUBLE) = 0)
       AS undrafted FROM info"""

HEIGHT_WEIGHT_PAIRS_SQL = "WITH" + _CLEAN_PLAYER_INFO + r""",
fixed AS (
  SELECT player_id,
         TRY_CAST(NULLIF(regexp_extract(height, '(\d+(\.\d+)?)', 1), '') AS DOUBLE) AS h,
         CASE WHEN regexp_full_match(height, '(\d+)[-,](\d+)')
              THEN CAST(regexp_extract(height, '^(\d+)[-,](\d+)$', 1) AS INTEGER) * 12
                   + CAST(regexp_extract(height, '^(\d+)[-,](\d+)$', 2) AS INTEGER) END AS height_inches,
         CASE WHEN TRY_CAST(weight AS DOUBLE) > 500 THEN TRY_CAST(weight AS DOUBLE) / 10
              ELSE TRY_CAST(weight AS DOUBLE) END AS w
  FROM info
)
SELECT player_id, h AS height, height_inches, w AS weight FROM fixed
WHERE h IS NOT NULL AND w IS NOT NULL AND NOT isnan(w)"""

LONGEST_WIN_STREAKS_SQL = r"""
WITH numbered AS (
  SELECT *, row_number() OVER () AS pos FROM game
),
latest AS (
  SELECT * FROM numbered WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pos DESC) = 1
),
clean_game AS (
  SELECT game_id,
         CASE WHEN regexp_full_match(trim(game_date), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(trim(game_date) AS TIMESTAMP) END AS game_date,
         team_id_home, team_id_away, trim(wl_home) AS wl_home, trim(wl_away) AS wl_away,
         CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS pts_home,
         CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pts_away
  FROM latest
),
tg AS (
  SELECT game_id, game_date, team_id_home AS team_id, 1 AS is_home,
         coalesce(wl_home = 'W', false) AS win FROM clean_game WHERE pts_home IS NOT NULL
  UNION ALL
  SELECT game_id, game_date, team_id_away, 0, coalesce(wl_away = 'W', false)
  FROM clean_game WHERE pts_away IS NOT NULL
),
named AS (SELECT id AS team_id, trim(full_name) AS full_name FROM team WHERE full_name IS NOT NULL),
rows AS (
  SELECT tg.* FROM tg JOIN named USING (team_id) WHERE game_date IS NOT NULL
),
seq AS (
  SELECT *, sum(CASE WHEN win THEN 0 ELSE 1 END) OVER (
           PARTITION BY team_id ORDER BY game_date, game_id, is_home
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM rows
),
runs AS (
  SELECT team_id, run_id, count(*) AS len,
         arg_min(game_id, (game_date, game_id, is_home)) AS first_game_id,
         arg_max(game_id, (game_date, game_id, is_home)) AS last_game_id,
         min((game_date, game_id, is_home)) AS first_pos
  FROM seq WHERE win GROUP BY team_id, run_id
),
best AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY len DESC, first_pos) = 1
)
SELECT n.team_id, n.full_name, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak,
       b.first_game_id, b.last_game_id
FROM named n JOIN (SELECT DISTINCT team_id FROM rows) r USING (team_id)
LEFT JOIN best b USING (team_id)"""
