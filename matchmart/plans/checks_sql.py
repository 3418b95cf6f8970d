"""Reference SQL for cleaning, key and warehouse checks, used by the tests as an oracle.

Written for DuckDB over the raw tables registered as views under their own names.
Every key column in these tables is a never-NULL or integer column, so the clean
tables' keys equal the raw ones.
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'team' AS "table", count(*) AS "rows" FROM team
UNION ALL SELECT 'team_xref', count(*) FROM team_xref
UNION ALL SELECT 'player', count(*) FROM player
UNION ALL SELECT 'common_player_info', count(*) FROM common_player_info
UNION ALL SELECT 'game', count(*) FROM game
UNION ALL SELECT 'game_summary', count(*) FROM game_summary
UNION ALL SELECT 'other_stats', count(*) FROM other_stats"""

AUDIT_NULL_KEYS_SQL = """
SELECT 'team' AS "table", count(*) FILTER (WHERE id IS NULL) AS nulls FROM team
UNION ALL SELECT 'player', count(*) FILTER (WHERE id IS NULL) FROM player
UNION ALL SELECT 'common_player_info', count(*) FILTER (WHERE person_id IS NULL) FROM common_player_info
UNION ALL SELECT 'game_summary', count(*) FILTER (WHERE game_id IS NULL) FROM game_summary
UNION ALL SELECT 'game', count(*) FILTER (WHERE game_id IS NULL) FROM game
UNION ALL SELECT 'other_stats', count(*) FILTER (WHERE game_id IS NULL) FROM other_stats"""

AUDIT_DUPLICATE_KEYS_SQL = """
SELECT 'team' AS "table", count(*) - count(DISTINCT id) AS duplicates FROM team
UNION ALL SELECT 'player', count(*) - count(DISTINCT id) FROM player
UNION ALL SELECT 'common_player_info', count(*) - count(DISTINCT person_id) FROM common_player_info
UNION ALL SELECT 'game_summary', count(*) - count(DISTINCT game_id) FROM game_summary
UNION ALL SELECT 'game', count(*) - count(DISTINCT game_id) FROM game
UNION ALL SELECT 'other_stats', count(*) - count(DISTINCT game_id) FROM other_stats"""

PK_DUPLICATE_CHECK_SQL = """
WITH c AS (
  SELECT 'team' AS "table", 'team_id' AS key_column,
         count(*) - count(DISTINCT coalesce(CAST(id AS VARCHAR), '<null>')) AS dup_rows FROM team
  UNION ALL SELECT 'player', 'player_id',
         count(*) - count(DISTINCT coalesce(CAST(id AS VARCHAR), '<null>')) FROM player
  UNION ALL SELECT 'common_player_info', 'player_id',
         count(*) - count(DISTINCT coalesce(CAST(person_id AS VARCHAR), '<null>'))
         FROM common_player_info
  UNION ALL SELECT 'game', 'game_id',
         count(*) - count(DISTINCT coalesce(CAST(game_id AS VARCHAR), '<null>')) FROM game)
SELECT "table", key_column, dup_rows, dup_rows = 0 AS ok FROM c"""

FK_ORPHAN_CHECK_SQL = """
WITH c AS (
  SELECT 'common_player_info.player_id' AS child, 'player.player_id' AS parent,
         count(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT id FROM player WHERE id IS NOT NULL)) AS unmatched
  FROM common_player_info
  UNION ALL SELECT 'common_player_info.team_id', 'team.team_id',
         count(*) FILTER (WHERE team_id IS NULL OR team_id NOT IN (SELECT id FROM team WHERE id IS NOT NULL))
  FROM common_player_info
  UNION ALL SELECT 'game_summary.game_id', 'game.game_id',
         count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM game WHERE game_id IS NOT NULL))
  FROM game_summary
  UNION ALL SELECT 'game.team_id_home', 'team.team_id',
         count(*) FILTER (WHERE team_id_home IS NULL OR team_id_home NOT IN (SELECT id FROM team WHERE id IS NOT NULL))
  FROM game
  UNION ALL SELECT 'game.team_id_away', 'team.team_id',
         count(*) FILTER (WHERE team_id_away IS NULL OR team_id_away NOT IN (SELECT id FROM team WHERE id IS NOT NULL))
  FROM game)
SELECT child, parent, unmatched, unmatched = 0 AS ok FROM c"""

ORPHAN_KEY_REPORT_SQL = """
WITH o AS (
  SELECT 'game.team_id_home' AS origin, team_id_home AS team_id FROM game
  UNION ALL SELECT 'game.team_id_away', team_id_away FROM game
  UNION ALL SELECT 'other_stats.team_id_home', team_id_home FROM other_stats
  UNION ALL SELECT 'other_stats.team_id_away', team_id_away FROM other_stats)
SELECT origin, team_id, count(*) AS n FROM o
WHERE team_id IS NULL OR team_id NOT IN (SELECT id FROM team WHERE id IS NOT NULL)
GROUP BY origin, team_id"""

REMAP_OUT_OF_RANGE_TEAM_KEYS_SQL = """
SELECT game_id,
       CASE WHEN team_id_home BETWEEN 1610612737 AND 1610612766 THEN team_id_home ELSE 0 END AS team_id_home,
       CASE WHEN team_id_away BETWEEN 1610612737 AND 1610612766 THEN team_id_away ELSE 0 END AS team_id_away
FROM game"""

REMAP_LEGACY_TEAM_IDS_SQL = """
WITH m AS (SELECT legacy_team_id, team_id FROM team_xref WHERE team_id IS NOT NULL)
SELECT g.game_id, coalesce(h.team_id, g.team_id_home) AS team_id_home,
       coalesce(a.team_id, g.team_id_away) AS team_id_away
FROM game g LEFT JOIN m h ON g.team_id_home = h.legacy_team_id
LEFT JOIN m a ON g.team_id_away = a.legacy_team_id"""

DEDUPE_GAMES_BY_KEY_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS pos FROM game)
SELECT game_id, season_id, game_date, team_id_home, team_id_away, wl_home, wl_away, pts_home,
       pts_away, plus_minus_home
FROM numbered WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pos DESC) = 1"""

_SUMMARY_DAY = r"""CASE WHEN regexp_full_match(trim(game_date_est), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN CAST(TRY_CAST(trim(game_date_est) AS TIMESTAMP) AS DATE) END"""

DIM_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT {_SUMMARY_DAY} AS day FROM game_summary)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, day AS date,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS day, strftime(day, '%B') AS month_name,
       CAST(quarter(day) AS INTEGER) AS quarter, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday,
       strftime(day, '%A') AS weekday_name
FROM d WHERE day IS NOT NULL"""

SEASON_DATE_VIOLATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT game_id, season, {_SUMMARY_DAY} AS game_date FROM game_summary)
SELECT game_id, season, game_date FROM s
WHERE game_date IS NOT NULL AND season IS NOT NULL
  AND year(game_date) <> season AND year(game_date) <> season + 1"""

UNKNOWN_TEAM_MEMBER_SQL = """
WITH t AS (
  SELECT id AS team_id, trim(full_name) AS full_name, trim(abbreviation) AS abbreviation,
         trim(nickname) AS nickname, trim(city) AS city, trim(state) AS state, year_founded
  FROM team)
SELECT * FROM t
UNION ALL
SELECT 0, 'Unknown Team', 'UNK', NULL, 'N/A', NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM team WHERE id = 0)"""

REMAP_ORPHAN_TEAM_KEYS_SQL = """
SELECT person_id AS player_id,
       CASE WHEN team_id = 0 OR team_id IN (SELECT id FROM team WHERE id IS NOT NULL) THEN team_id
            ELSE 0 END AS team_id
FROM common_player_info"""
