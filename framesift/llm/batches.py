"""Appending columns that an Arrow batch function computes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def append_columns(df: DataFrame, compute: Callable[[], Callable[[pa.RecordBatch], list]], schema: str,
                   keep: list[str] | None = None, piece_bytes: int | None = None) -> DataFrame:
    """``df`` with the columns of the DDL ``schema`` appended, batch by batch and without a shuffle.

    ``compute`` runs once in each task and returns the function that turns a
    batch into one array (or list) for each new column.  ``keep`` names the input columns
    that stay (all by default).  As with ``withColumn``, a new column
    replaces an input column of its name, whatever the case.  With ``piece_bytes`` a larger batch is
    handled and handed on in pieces of about that size, which bounds what ``compute`` holds at once.
    """
    new = _parse_datatype_string(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names, new_names = [f.name for f in kept], new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for batch in pieces(batches, piece_bytes) if piece_bytes else batches:
            made = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in each(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names=names + new_names)
        pa.default_memory_pool().release_unused()  # the worker waits for its next task, often for long

    return df.mapInArrow(run, StructType([StructField(f.name, f.dataType, True) for f in [*kept, *new]]))


def pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, or one longer row."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, max(1, len(batch)), rows))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
