"""Helpers for running NumPy code inside `mapInArrow` tasks."""

from collections.abc import Iterator

import pyarrow as pa

MAX_BLOCK_BYTES = 128 * 1024 * 1024


def iter_blocks(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of about `target_rows` rows.

    A table is emitted early once it reaches `MAX_BLOCK_BYTES`, so task memory stays bounded
    regardless of partition size.
    """
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= target_rows or n_bytes >= MAX_BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
