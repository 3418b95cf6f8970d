"""Arrow batches in slices, so a task's memory does not depend on the session's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_ROWS = 256


def map_slices(df: DataFrame, schema: str | StructType,
               function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to ``SLICE_ROWS`` rows at a time; it may return any number of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield function(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, source: str, fields: str,
                function: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` (a schema string), computed from column ``source``.

    Columns of the same names are replaced. ``keep`` names the other columns to return, by
    default all; what is left out is not sent back from Python.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    sent = df.select(*kept) if source in kept else df.select(*kept, source)
    schema = StructType(df.select(*kept).schema.fields + new.fields)

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = [rows.column(c) for c in kept] + function(rows.column(source))
        return pa.RecordBatch.from_arrays(columns, schema.names)

    return map_slices(sent, schema, run)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list per numpy array."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))
