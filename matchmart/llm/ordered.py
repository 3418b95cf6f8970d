"""Rows of one key read in order, as a stream: a key may hold any number of rows.

The rows of a key meet in one task, which is what an ordered result needs, but are never held
together: Spark sorts them, on disk if need be, and they pass by in Arrow batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType


def in_order(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """All rows of a key in one partition, one key after the other, each in ``order``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def joined_sha256(rows: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: lowercase hex of the hash of its values, joined by ``separator``.

    ``rows`` come from ``in_order``, or from it through steps that keep the order. NULL values are
    left out; a key with no others has the hash of the empty text.
    """
    schema = StructType([StructField(key, rows.schema[key].dataType), *StructType.fromDDL("sha256 string").fields])
    between = separator.encode()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, started, current = None, False, None
        for batch in batches:
            names, hashes = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or name != current:
                    if state is not None:
                        names.append(current)
                        hashes.append(state.hexdigest())
                    state, started, current = hashlib.sha256(), False, name
                data = text.as_py()
                if data is not None:
                    state.update((between if started else b"") + data)
                    started = True
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(names, batch.column(0).type), pa.array(hashes)], schema.names)
            last = batch.column(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], last), pa.array([state.hexdigest()])], schema.names)

    return rows.select(key, rows[value].cast("binary").alias("value")).mapInArrow(hashed, schema)
