"""Staging: write an intermediate table to the shared checkpoint folder and read it back.

Used where one prepared table feeds many downstream plans (dimensions, facts and a
dozen checks read the same deduplicated, key-repaired sources). Writing it once
cuts the lineage, so a lost executor recomputes from the staged files rather than
from the raw scans and shuffles, every consumer scans Parquet with accurate size
statistics for join planning, and the analyzer no longer re-plans the full chain
in every consumer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from matchmart.session import work_dir
from matchmart.sources.versioned import delete_folder

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = Lock()
# The setting before, then one entry for each query under way.
_RELEASING: list[str] = []
# Folder and catalog table (if any) of each staged table of this process.
_STAGED: WeakKeyDictionary[DataFrame, tuple[str, str | None]] = WeakKeyDictionary()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries run inside are deleted as each query ends.

    A staged table is read from its own files from then on, so the shuffles that made it
    would only fill the executors' disks until the driver's next garbage collection.
    """
    # Queries of several threads may overlap: the first one in sets it, the last one out restores it.
    with _LOCK:
        if not _RELEASING:
            _RELEASING.append(spark.conf.get(_RELEASE, "false"))
        _RELEASING.append("true")
        spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        with _LOCK:
            _RELEASING.pop()
            if len(_RELEASING) == 1:
                spark.conf.set(_RELEASE, _RELEASING.pop())


def concurrently(jobs: dict[str, Callable[[], Any]], parallel: int = 4) -> dict[str, Any]:
    """The results of several functions by name, ``parallel`` at a time, so small jobs share the cores."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def stage(df: DataFrame, name: str, bucket_by: str | None = None,
          buckets: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return the re-read table.

    With ``bucket_by`` the table is written bucketed on that key and registered in the
    session catalog, so later joins and aggregations on the key read it already
    partitioned instead of shuffling it again. There are ``buckets`` of them, by default
    one per shuffle partition; rows are arranged by bucket first, so each is one file.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage", name)
    if bucket_by is None:
        with released_shuffles(spark):
            df.write.mode("overwrite").parquet(path)
        staged = spark.read.parquet(path)
        _STAGED[staged] = (path, None)
        return staged
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "matchmart_stage_" + path.rstrip("/").rsplit("/", 1)[-1] + "_" + name
    with released_shuffles(spark):
        (df.repartition(buckets, bucket_by).write.mode("overwrite").format("parquet").option("path", path)
         .bucketBy(buckets, bucket_by).saveAsTable(table))
    staged = spark.table(table)
    _STAGED[staged] = (path, table)
    return staged


def drop_staged(*tables: DataFrame) -> None:
    """Remove staged tables that nothing reads any more; other DataFrames are left alone."""
    for df in tables:
        path, table = _STAGED.pop(df, (None, None))
        if table:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
        if path:
            delete_folder(df.sparkSession, path)


def stage_all(tables: dict[str, DataFrame], prefix: str = "", parallel: int = 4,
              bucket_by: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Stage several tables; their write jobs run concurrently so small ones share the cores."""
    keys = bucket_by or {}
    return concurrently({name: partial(stage, df, f"{prefix}{name}", keys.get(name))
                         for name, df in tables.items()}, parallel)
