"""Raw league tables stored as Parquet, one dataset per table, in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.sources.schemas import RAW_SCHEMAS

# The seven raw tables of the league, in load order.
RAW_TABLES = tuple(RAW_SCHEMAS)

# Columns that record where a row was stored; used to decide which re-send is latest.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table with the columns that are stored, whatever is declared."""
    return spark.read.parquet(table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str,
               with_position: bool = False) -> DataFrame:
    """Read one raw table with its declared schema; ``with_position`` adds its file name and row index.

    Declared columns that are not stored are NULL; stored ones that are not declared follow
    the declared ones, so nothing delivered is lost. The position columns come from Parquet
    metadata, so they cost no extra scan and give a total storage order (files in name order,
    then row within the file).
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[table])
    extra = [f for f in read_stored(spark, folder, table).schema if f.name not in schema.names]
    df = spark.read.schema(StructType(schema.fields + extra)).parquet(table_path(folder, table))
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                       F.col("_metadata.row_index").alias(SOURCE_ROW))
    return df


def read_tables(spark: SparkSession, folder: str, tables=RAW_TABLES,
                with_position: bool = False) -> dict[str, DataFrame]:
    """All raw tables of a folder, keyed by table name (lazy; nothing is scanned yet)."""
    return {t: read_table(spark, folder, t, with_position) for t in tables}


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE_FILE, SOURCE_ROW)
