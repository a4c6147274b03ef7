"""Remove long repeated substrings from a corpus using run-length Burrows-Wheeler indexes.

The corpus does not fit in one index, so the text is first partitioned into shards such that
identical windows always land in the same shard:

1. A window's *anchor* is its minimizer: the lowest hash among its fixed-length substrings. Identical
   windows have the same anchor, so a window with a unique anchor cannot repeat.
2. Each shared anchor is assigned to a bucket (the `home` column). Adjacent anchors usually get the
   same bucket, so a copied page is shuffled as one *passage*. Identical passages are deduplicated
   and counted.
3. The passages in a bucket are indexed together, and their matching statistics identify the repeats.

A bucket too large for one index, such as the text around very common boilerplate, is indexed in
parts. Each part forwards one occurrence of each of its windows, to be repartitioned with longer
anchors. The recursion ends when the anchor spans the whole window. Hashes are only used for routing;
matches are always found by comparing bytes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.llm.run_length_index import RunLengthIndex, encode_symbols
from ledgerward.llm.tables import (
    Materialize,
    document_key,
    join_totals,
    scratch_tables,
    utf8_bytes,
    replace_spans,
)
from ledgerward.llm.texts import (
    TextBuffer,
    sizes_to_bounds,
    iter_text_chunks,
    group_indices,
    positions_in_group,
    run_starts,
)
from ledgerward.operators.joins import lookup_join, sparse_lookup_join
from ledgerward.workspace import store

# Windows hashed per chunk, and bytes of small buckets packed into one index; both sized for the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_PACKED_BYTES = 1 << 16
# Hot key threshold: an anchor with more occurrences than this gets its own bucket.
_CROWD = 60
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _RoutingConfig:
    """The window length, the bucket size limit, and the remaining anchor lengths to try."""

    min_length: int
    shard_bytes: int
    anchor_lengths: Sequence[int]

    @property
    def stretch(self) -> int:
        """Windows per text segment that may share a bucket, sized so `_CROWD` copies fit in one shard."""
        return max(self.shard_bytes // _CROWD - self.min_length, self.min_length)


def remove_repeats(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    For each row of `doc_id` and `text`, returns `doc_id`, `n_bytes`, the maximal removed `spans`
    (`start` and `end` as UTF-8 byte offsets) and the `kept` bytes, which may end mid-character.
    All occurrences are removed, including overlapping ones and those within one text. Matches never
    cross text boundaries.

    A null text is treated as empty. IDs may be null or duplicated, and duplicate rows count as repeats.
    Texts of any length are split into passages. Empty input gives empty output, and other columns are
    ignored. `shard_bytes` limits the index size and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    anchor_lengths = sorted({-(-min_length * eighths // 8) for eighths in (3, 7, 8)})
    routing = _RoutingConfig(min_length, shard_bytes, anchor_lengths)
    texts = docs.select(document_key().alias("key"), utf8_bytes("text"))
    with scratch_tables(docs.sparkSession, "repeats") as save_scratch:
        ranges = _find_repeated_ranges(texts, routing, save_scratch)
        doc_spans = store(
            ranges.groupBy("key").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    spans = F.coalesce(F.sort_array("spans"), F.array())
    with_spans = sparse_lookup_join(texts, doc_spans, ["key"], "left").withColumn(
        "spans", spans
    )
    kept_bytes = replace_spans("text", "spans", "").cast("binary").alias("kept")
    return with_spans.select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        "spans",
        kept_bytes,
    )


def _find_repeated_ranges(
    texts: DataFrame, routing: _RoutingConfig, save_scratch: Materialize
) -> DataFrame:
    """Return the maximal repeated ranges of each `text` as rows of `key`, `start` and `end`."""
    passages = save_scratch(_extract_candidate_passages(texts, routing, save_scratch))
    next_routing = replace(routing, anchor_lengths=routing.anchor_lengths[1:])
    passage_sizes = passages.select("home", "digest", "n_bytes").distinct()
    part_counts = passage_sizes.groupBy("home").agg(
        F.ceil(F.sum("n_bytes") / routing.shard_bytes).alias("n_parts")
    )
    oversized_buckets = store(
        part_counts.filter(
            (F.col("n_parts") > 1) & F.lit(bool(next_routing.anchor_lengths))
        )
    )

    deduplicated = passages.groupBy("home", "digest", "text").agg(
        F.count("*").alias("copies")
    )
    shard = F.xxhash64("home", F.pmod(F.xxhash64("digest"), F.col("n_parts")))
    sharded = lookup_join(deduplicated, oversized_buckets, ["home"], "left").withColumn(
        "shard", shard
    )
    sorted_by_shard = sharded.repartition("shard").sortWithinPartitions("shard")
    schema = "digest binary, start int, end int, passed_on binary"
    ranges = sorted_by_shard.mapInArrow(
        lambda batches: _mark_repeats(batches, routing.min_length), schema
    )
    if oversized_buckets.n_rows:
        saved_ranges = save_scratch(ranges)
        forwarded = saved_ranges.filter(F.isnotnull("passed_on")).select(
            F.struct("digest", "start"), "passed_on"
        )
        forwarded_repeats = _find_repeated_ranges(
            forwarded.toDF("key", "text"), next_routing, save_scratch
        )
        across_parts = forwarded_repeats.select(
            "key.digest", *_shift_range("key.start")
        )
        within_parts = saved_ranges.filter(F.isnull("passed_on")).drop("passed_on")
        ranges = save_scratch(_merge_ranges(within_parts.union(across_parts), "digest"))
    passage_ranges = passages.select("key", "offset", "digest").join(ranges, "digest")
    return _merge_ranges(passage_ranges.select("key", *_shift_range("offset")), "key")


def _shift_range(offset_col: str) -> list[Column]:
    return [
        (F.col(offset_col) + F.col(bound)).alias(bound) for bound in ("start", "end")
    ]


def _merge_ranges(ranges: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent ranges for each key."""
    window_spec = Window.partitionBy(key_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("opens", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("span_no", F.count_if("opens").over(window_spec))
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered.groupBy(key_col, "span_no").agg(*span_bounds).drop("span_no")


def _extract_candidate_passages(
    texts: DataFrame, routing: _RoutingConfig, save_scratch: Materialize
) -> DataFrame:
    """Extract the passages that may contain repeats. Each window belongs to at most one passage."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, first int, n_windows int, anchor bigint, n_seen bigint"
    runs = save_scratch(
        texts.mapInArrow(lambda batches: _anchor_runs(batches, routing), schema)
    )

    segment_id = F.floor(F.col("first") / routing.stretch)
    anchors = runs.groupBy("anchor").agg(
        F.sum("n_seen").alias("n"),
        F.min(F.xxhash64("key", segment_id)).alias("stretch"),
    )
    bucket = F.when(F.col("n") > _CROWD, F.col("anchor")).otherwise(F.col("stretch"))
    anchor_buckets = anchors.filter(F.col("n") > 1).select(
        "anchor", bucket.alias("home")
    )
    shared_runs = join_totals(runs, anchor_buckets, "anchor").select(
        "key", "home", "first", "n_windows"
    )

    # Gaps and islands: contiguous runs have the same number of skipped windows before them.
    window_spec = Window.partitionBy("key", "home").orderBy("first")
    gaps = F.col("first") + F.col("n_windows") - F.sum("n_windows").over(window_spec)
    with_gaps = shared_runs.repartition("key").distinct().withColumn("gaps", gaps)
    islands = with_gaps.groupBy("key", "home", "gaps", segment_id).agg(
        F.min("first").alias("offset"),
        (F.sum("n_windows") + routing.min_length - 1).cast("int").alias("n_bytes"),
    )
    doc_slices = islands.groupBy("key").agg(
        F.collect_list(F.struct("home", "offset", "n_bytes")).alias("pieces")
    )
    slices = sparse_lookup_join(texts, doc_slices, ["key"]).select(
        "key", "text", F.inline("pieces")
    )
    passages = slices.withColumn(
        "text", F.col("text").substr(F.col("offset") + 1, F.col("n_bytes"))
    )
    return passages.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs of windows with the same anchor, split every `routing.stretch` windows."""
    n_candidates = routing.min_length - routing.anchor_lengths[0] + 1
    for chunk in iter_text_chunks(batches):
        texts = TextBuffer(chunk["text"])
        n_windows = np.maximum(np.diff(texts.bounds) - routing.min_length, 0)
        if not n_windows.any():
            continue
        data = np.frombuffer(texts.raw, np.uint8)
        changes, anchors = _find_anchor_changes(
            data, routing.anchor_lengths[0], n_candidates
        )
        segments = sizes_to_bounds(-(-n_windows // routing.stretch))
        segment_starts = texts.bounds[
            group_indices(segments)
        ] + routing.stretch * positions_in_group(segments)
        text_ends = texts.bounds[:-1] + n_windows
        edges = np.sort(np.concatenate([changes, segment_starts, text_ends]))
        text_idx = np.searchsorted(texts.bounds, edges[:-1], "right") - 1
        is_valid = (edges[:-1] < text_ends[text_idx]) & (edges[:-1] < edges[1:])
        start = edges[:-1][is_valid]
        length = np.diff(edges)[is_valid]
        text_idx = text_idx[is_valid]
        anchor = anchors[np.searchsorted(changes, start, "right") - 1]
        offset = start - texts.bounds[text_idx]
        runs = np.union1d(
            run_starts(anchor), np.flatnonzero(offset % routing.stretch == 0)
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_idx[runs]),
                "first": offset[runs].astype(np.int32),
                "n_windows": np.add.reduceat(length, runs).astype(np.int32),
                "anchor": anchor[runs].view(np.int64),
                "n_seen": np.diff(runs, append=len(start)),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, anchor_length: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor's position changes, and the anchor at each.

    Ties go to the rightmost hash, so two identical windows never share an anchor occurrence, even
    where they overlap in periodic text.
    """
    starts = []
    anchors = []
    window_length = anchor_length + n_candidates - 1
    for offset in range(0, len(data) - window_length + 1, _WINDOWS_PER_CHUNK):
        lookback = min(offset, 1)
        chunk = (
            data[
                offset - lookback : offset + _WINDOWS_PER_CHUNK + window_length - 1
            ].astype(np.uint64)
            + 1
        )
        hashes = _sliding_reduce(chunk, anchor_length, _combine_hashes)
        min_hashes = _sliding_reduce(hashes, n_candidates, np.minimum)
        is_new_anchor = min_hashes == hashes[n_candidates - 1 :]
        is_new_anchor[run_starts(min_hashes)] = True
        changes = np.flatnonzero(is_new_anchor[lookback:])
        starts.append(offset + changes)
        anchors.append(min_hashes[lookback + changes])
    return np.concatenate(starts), np.concatenate(anchors)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _HASH_MULTIPLIER
    combined ^= combined >> 29
    combined += right
    return combined


def _mark_repeats(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard and yield the passage ranges covered by matches of at least `min_length` bytes.

    For the parts of an oversized bucket, also yield the ranges to forward, with their text in `passed_on`.
    """
    for shard in _iter_shard_tables(batches):
        texts, digests = shard["text"].to_pylist(), shard["digest"].combine_chunks()
        symbols, bounds = encode_symbols(texts)
        lcp_prev, lcp_next = RunLengthIndex.build(symbols).matching_statistics(symbols)
        is_window = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(symbols))
            > min_length
        )
        has_duplicates = np.repeat(shard["copies"].to_numpy() > 1, np.diff(bounds))
        is_oversized = np.repeat(
            shard["n_parts"].is_valid().to_numpy(), np.diff(bounds)
        )
        is_repeated = (np.maximum(lcp_prev, lcp_next) >= min_length) | (
            is_window & has_duplicates
        )
        should_forward = is_window & is_oversized & (lcp_prev < min_length)

        for window_mask, include_text in ((is_repeated, False), (should_forward, True)):
            edges = np.flatnonzero(np.diff(window_mask, prepend=False))
            passage_idx = np.searchsorted(bounds, edges[::2], "right") - 1
            starts, ends = (
                edges[::2] - bounds[passage_idx],
                edges[1::2] - bounds[passage_idx] + min_length - 1,
            )
            substrings = (
                texts[i][start:end]
                for i, start, end in zip(passage_idx, starts, ends, strict=True)
            )
            yield pa.record_batch(
                {
                    "digest": digests.take(passage_idx),
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "passed_on": pa.array(
                        substrings if include_text else [None] * len(passage_idx),
                        pa.binary(),
                    ),
                }
            )


def _iter_shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of passages, sorted by shard, into tables of complete shards."""
    buffer, buffered_bytes, prev_shard = [], 0, None
    for batch in batches:
        shards = batch["shard"].to_pylist()
        sizes = pc.binary_length(batch["text"]).to_pylist()
        start = 0
        for row_idx, (shard, size) in enumerate(zip(shards, sizes, strict=True)):
            if shard != prev_shard and buffered_bytes >= _PACKED_BYTES:
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(start, row_idx - start)]
                )
                buffer, buffered_bytes, start = [], 0, row_idx
            buffered_bytes = buffered_bytes + size
            prev_shard = shard
        buffer.append(batch.slice(start))
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)
