"""Cleaning and key-repair jobs over a raw folder.

Reports about names are built from table schemas only; every other job is one lazy
projection, filter or aggregate over the raw Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators import cleaning as C
from matchmart.operators import keys as K
from matchmart.plans.tables import clean_table_from
from matchmart.sources.raw import RAW_TABLES, read_stored, read_table, read_tables

# Warehouse key columns and the types they are cast to, when every value fits.
WAREHOUSE_KEY_TYPES = {
    "game_summary": {"game_date_est": "date"},
    "team": {"team_id": "int"},
    "player": {"player_id": "int"},
    "common_player_info": {"player_id": "int"},
    "game": {"game_id": "bigint", "team_id_home": "int", "team_id_away": "int"},
    "other_stats": {"game_id": "bigint", "team_id_home": "int", "team_id_away": "int"},
}


def snake_case_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(table, column, clean_name) for every stored column of every table."""
    return C.snake_case_report({t: read_stored(spark, raw_dir, t) for t in RAW_TABLES})


def drop_empty_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(table, rows_before, rows_after) with all-NULL rows dropped."""
    return C.empty_rows_report(read_tables(spark, raw_dir))


def normalize_null_tokens_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """game_summary with text trimmed and missing-value tokens as NULL."""
    return C.normalize_null_tokens(read_table(spark, raw_dir, "game_summary"))


def coerce_id_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.id_coercion_report(read_tables(spark, raw_dir))


def coerce_date_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.date_coercion_report(read_tables(spark, raw_dir))


def clean_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """game_summary through the whole cleaning chain."""
    return C.clean_table(read_table(spark, raw_dir, "game_summary"), "game_summary")


def canonicalize_id_names_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(table, column, new_name) for every stored key column that gets a shared name."""
    return C.canonical_names_report({t: read_stored(spark, raw_dir, t) for t in RAW_TABLES})


def normalize_player_info_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    info = C.clean_table(read_table(spark, raw_dir, "common_player_info"), "common_player_info")
    return C.normalize_player_info(info).select(
        "player_id", "team_id", "height", "height_inches", "weight", "season_exp")


def cast_best_effort_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per warehouse key column: failing values and whether the cast was applied.

    Each table's failure count is one aggregate; the tables are checked concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    def check(item):
        table, targets = item
        return C.cast_best_effort(clean_table_from(spark, raw_dir, table), targets, table)[1]

    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(check, WAREHOUSE_KEY_TYPES.items()))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def remap_out_of_range_team_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    game = read_table(spark, raw_dir, "game").select("game_id", "team_id_home", "team_id_away")
    return K.remap_out_of_range(game, ["team_id_home", "team_id_away"])


def remap_legacy_team_ids_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    game = read_table(spark, raw_dir, "game").select("game_id", "team_id_home", "team_id_away")
    xref = read_table(spark, raw_dir, "team_xref")
    return K.remap_via_xref(game, ["team_id_home", "team_id_away"], xref)


def unknown_team_member_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    team = clean_table_from(spark, raw_dir, "team")
    return K.ensure_unknown_member(team).select(
        "team_id", "full_name", "abbreviation", "nickname", "city", "state", "year_founded")


def remap_orphan_team_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    team = K.ensure_unknown_member(clean_table_from(spark, raw_dir, "team"))
    info = clean_table_from(spark, raw_dir, "common_player_info").select("player_id", "team_id")
    return K.remap_orphans(info, ["team_id"], team)


def dedupe_games_by_key_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per game_id: the last row in storage order, raw values."""
    game = read_table(spark, raw_dir, "game", with_position=True)
    cols = ["game_id", "season_id", "game_date", "team_id_home", "team_id_away", "wl_home",
            "wl_away", "pts_home", "pts_away", "plus_minus_home"]
    latest = K.latest_per_key(game.select(*cols, *[c for c in game.columns if c.startswith("_source")]),
                              "game_id")
    return latest.select(*cols)


def table_row_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(table, rows) for every raw table, repeats and NULL-holding rows counted."""
    from matchmart.operators.quality import row_counts
    return row_counts(read_tables(spark, raw_dir, RAW_TABLES))

