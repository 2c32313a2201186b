"""Arrow output batches bounded by bytes.

Per-row helpers that emit images or tensors can turn a small input batch
into a very large output batch; ``BatchBuilder`` hands back a batch as soon
as the rows gathered so far pass a byte budget, so no output batch grows
with the input batch size.  ``unpacked`` does the same for files of many records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

# Largest payload bytes gathered into one output batch.
MAX_BATCH_BYTES = 32 << 20
# Payload bytes of unpacked records in one output batch, and what a row takes besides.
RECORD_BATCH_BYTES = 4 << 20
RECORD_ROW_BYTES = 200


class BatchBuilder:
    """Collects rows column by column and cuts batches at ``max_bytes``."""

    def __init__(self, schema: pa.Schema, max_bytes: int = MAX_BATCH_BYTES):
        self.schema = schema
        self.max_bytes = max_bytes
        self._reset()

    def _reset(self) -> None:
        self.columns = {f.name: [] for f in self.schema}
        self.n_bytes = 0

    def append(self, row: dict, n_bytes: int = 0) -> None:
        for name, values in self.columns.items():
            values.append(row[name])
        self.n_bytes += n_bytes

    @property
    def full(self) -> bool:
        return self.n_bytes >= self.max_bytes

    def take(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.columns, schema=self.schema)
        self._reset()
        return batch


def unpacked(batches: Iterator[pa.RecordBatch], carry: list[str], schema: pa.Schema,
             records: Callable[[pa.RecordBatch], Iterable[tuple]], max_bytes: int = RECORD_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """One row per record of each input row: its ``carry`` columns, then those of ``schema``.

    ``records`` yields the number of the input row and the values of ``schema``, one record at a time; an output batch is cut
    as soon as its payloads reach ``max_bytes``.  A ``payload`` must be bytes: Arrow never frees what a memoryview given to it shows.
    """
    payload = 1 + schema.get_field_index("payload")

    def build(kept, rows):
        source, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [c.take(pa.array(source, pa.int64())) for c in kept.columns] + [pa.array(c, f.type) for c, f in zip(columns, schema)],
            names=carry + schema.names)

    def each(batch):
        kept, rows, size = batch.select(carry), [], 0
        for record in records(batch):
            rows.append(record)
            size += len(record[payload] or b"") + RECORD_ROW_BYTES
            if size >= max_bytes:
                yield build(kept, rows)
                rows, size = [], 0
        if rows:
            yield build(kept, rows)

    return chain.from_iterable(map(each, batches))  # unlike a loop, this lets go of a batch before it asks for the next
