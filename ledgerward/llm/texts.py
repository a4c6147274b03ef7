"""Vectorized tokenization and hashing with NumPy, for use inside `mapInArrow` tasks."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"

# Bytes of text per chunk, small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
# SplitMix64 multipliers.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in `TextBuffer.raw`. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """A text column stored as one byte buffer, with a newline after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*texts, b""])
        self.raw = joined.lower() if lower_ascii else joined
        self.bounds = sizes_to_bounds([len(text) + 1 for text in texts])

    def matches(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a regex character class."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(b"".join(re.findall(byte_class, bytes(range(256)))))] = True
        return np.frombuffer(self.raw.translate(lookup_table.tobytes()), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that match `byte_class`, which must not match a newline."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.matches(byte_class)), self.bounds)
        )

    def words(self, byte_class: bytes = NON_SPACE) -> Spans:
        """Tokenize into maximal runs of bytes that match `byte_class`, which must not match a newline."""
        edges = np.flatnonzero(np.diff(self.matches(byte_class), prepend=False))
        return self._spans(edges[::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        """Return the span of each line, including empty lines."""
        ends = np.flatnonzero(self.matches(rb"\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))
        lengths = spans.ends - spans.starts

        def hash_block(starts: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return (
                mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
                + n_left.view(np.uint64) * _GOLDEN
            )

        hashes = hash_block(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        bounds = sizes_to_bounds((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[group_indices(bounds)]
        offsets = 8 * (positions_in_group(bounds) + 1)
        tail_hashes = mix64(
            hash_block(spans.starts[span_idx] + offsets, lengths[span_idx] - offsets)
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, bounds[:-1])
        return hashes

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly `n_bytes` of `text` each."""
    for batch in batches:
        offsets = sizes_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )[:-1]
        for start, end in pairwise([*run_starts(offsets // n_bytes), batch.num_rows]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the sliding window of `width` words starting at each word, truncated at the end of its text.

    Returns the hashes and a mask of the full-width windows.
    """
    n_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    windows = hashes.copy()
    for offset in range(1, width):
        windows = mix64(windows)
        windows[:-offset] += hashes[offset:] * (n_left[:-offset] > offset)
    return windows, n_left >= width


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def count_by_group(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true elements in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
