"""Clean tables as the batch export publishes them, built lazily from a raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.names import canonical_key_name, snake_case
from matchmart.operators.cleaning import (canonicalize_id_names, clean_table, data_columns,
                                          normalize_player_info, restrict_columns)
from matchmart.sources import versioned
from matchmart.sources.raw import RAW_TABLES, read_table


class CleanLayer(str):
    """A folder of clean tables as ``etl.batch_clean_export`` writes them.

    Analysis and profiling jobs take it in place of a raw folder and read its tables as they
    are. Jobs that keep the latest of repeated games need the order in which rows were
    delivered, which only the raw tables have; they refuse it.
    """


def clean(df: DataFrame, table: str, drop_empty: bool = True) -> DataFrame:
    """Clean one raw table, rename its keys, and fix it if it holds player profiles."""
    out = canonicalize_id_names(clean_table(df, table, drop_empty), table)
    if table == "common_player_info":
        out = normalize_player_info(out, add_height_inches=False)
    return out


def clean_table_from(spark: SparkSession, raw_dir: str, table: str, with_position: bool = False,
                     columns: list[str] | None = None, keep_unfilled: bool = True,
                     key: str | None = None) -> DataFrame:
    """The clean table; with ``columns`` (clean names) only those are read and returned.

    The rows are the same either way. Callers that have no use for rows with NULL in all
    of ``columns`` pass ``keep_unfilled=False``, which saves the search for them. Those that have
    no use for rows without a ``key`` name it: other columns are then not searched for values.
    """
    if isinstance(raw_dir, CleanLayer):
        if with_position:
            raise ValueError(f"the clean layer has no delivery order; read {table} from the raw tables")
        stored = versioned.read_current(spark, f"{raw_dir}/{table}")
        return stored if columns is None else stored.select(*columns)
    raw = read_table(spark, raw_dir, table, with_position)
    if columns is None and key is None:
        return clean(raw, table)
    stored = {canonical_key_name(snake_case(c), table): c for c in data_columns(raw)}
    if key is not None:
        place = [c for c in raw.columns if c not in data_columns(raw)]
        wanted = raw.select(*(stored[c] for c in columns or stored), *place)
        return clean(wanted.where(F.col(stored[key]).isNotNull()), table, drop_empty=False)
    return clean(restrict_columns(raw, [stored[c] for c in columns], keep_unfilled), table,
                 drop_empty=False)


def clean_tables(spark: SparkSession, raw_dir: str, tables=RAW_TABLES, with_position: bool = False,
                 columns: dict[str, list[str]] | None = None,
                 keep_unfilled: bool = True, keys: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Clean tables by name; ``columns`` and ``keys`` hold what ``clean_table_from`` takes for each."""
    return {t: clean_table_from(spark, raw_dir, t, with_position, (columns or {}).get(t), keep_unfilled,
                                (keys or {}).get(t))
            for t in tables}
