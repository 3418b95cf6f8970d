"""Versioned Parquet tables: write a complete new version, then switch to it.

Plain Parquet has no transactions, so a table that is rewritten from itself (an
upsert, an append-only dimension, a snapshot) is stored as numbered version folders
under one root. A version is visible only once Spark has committed it (its
``_SUCCESS`` marker exists), so a failed or replayed write never exposes a partial
table, and the version being read is never the one being written. Paths may be on
any Hadoop-compatible file system shared by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dir(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{_PREFIX}{versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version, or None (an empty DataFrame when ``schema`` is given)."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as a new version (the next number unless given) and return its path.

    Writing a given version again replaces that version only, which makes a replayed
    micro-batch idempotent.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, root)
        version = (versions[-1] + 1) if versions else 0
    path = f"{root}/{_PREFIX}{version}"
    df.write.mode("overwrite").parquet(path)
    return path
