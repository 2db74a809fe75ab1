"""Shuffle many small numeric records efficiently by packing a task's records for each ``bundle`` into one row.

Spark still partitions and sorts the rows, but the overhead is per bundle rather than per record.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from millpond.llm.arrays import to_binary_array, run_start_mask

_RECORDS_PER_BATCH = 1 << 17


def bundle_schema(record_schema: pa.Schema) -> str:
    """Return the DDL schema of the packed rows for the given record schema."""
    return ", ".join(
        ["bundle bigint", *(f"{name} binary" for name in record_schema.names)]
    )


def pack_bundles(records: pa.RecordBatch, bundle_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per distinct bundle id, serialising each column's values as bytes."""
    order = np.argsort(bundle_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bundle_ids[order])), len(order))
    columns = (column.to_numpy(False)[order] for column in records.columns)
    packed = [
        to_binary_array(values.view(np.uint8), offsets * values.itemsize)
        for values in columns
    ]
    return pa.record_batch(
        [bundle_ids[order[offsets[:-1]]], *packed], ["bundle", *records.schema.names]
    )


def unpack_bundles(
    batches: Iterable[pa.RecordBatch], record_schema: pa.Schema, order_by: str
) -> list[np.ndarray]:
    """Unpack bundled rows into one array per column, sorted by the ``order_by`` column."""
    table = pa.Table.from_batches(batches)
    dtypes = {field.name: field.type.to_pandas_dtype() for field in record_schema}
    columns = {
        name: np.frombuffer(b"".join(table[name].to_numpy()), dtype)
        for name, dtype in dtypes.items()
    }
    order = np.argsort(columns[order_by])
    return [values[order] for values in columns.values()]


def iter_bundles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily yield each bundle id with an iterator over its batches. The input must be sorted by ``bundle``."""

    def split_by_bundle(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        bundle_ids = batch["bundle"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(bundle_ids)), len(batch)]
        ):
            yield bundle_ids[start], batch[start:end]

    for bundle_id, group in groupby(
        (run for batch in batches for run in split_by_bundle(batch)), itemgetter(0)
    ):
        yield bundle_id, map(itemgetter(1), group)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small record batches into batches large enough to bundle efficiently."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        if (count := count + len(batch)) >= _RECORDS_PER_BATCH:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, count = [], 0
    if count:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
