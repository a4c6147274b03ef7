"""Near-duplicate clustering with b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are deduplicated first. The Hamming join then generates candidate
pairs, which are verified against the full shingle sets. This runs in two passes, so that a large
cluster of near-duplicates is never expanded into all of its pairs:

1. Documents that share LSH buckets are grouped into blocks of bounded size and compared within each
   block. The blocks of a large cluster overlap slightly, which is enough to connect its dense core.
2. A document that still has a nearby signature in a different block and component probes that
   block, unless it has too many unique shingles to reach the similarity threshold. After this pass,
   every pair within the signature radius is resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.llm.hamming import (
    SignatureLayout,
    find_candidate_blocks,
    assign_lsh_buckets,
)
from ledgerward.llm.tables import (
    Materialize,
    content_hash,
    join_totals,
    materialize,
    scratch_tables,
    split_groups,
    utf8_bytes,
    join_decisions,
)
from ledgerward.llm.texts import (
    TextBuffer,
    count_by_group,
    iter_text_chunks,
    mix64,
    group_indices,
    window_hashes,
)
from ledgerward.operators.components import connected_components
from ledgerward.operators.joins import sparse_lookup_join

# One in this many documents is replicated to a second block of its group.
_VISITOR_SAMPLE_INTERVAL = 8
_BLOCK_SHINGLES = 1 << 19
# Signatures are much smaller than texts, so each side of a signature tile holds this many blocks.
_BLOCKS_PER_TILE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. `block_documents` limits the work per task without affecting the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    layout: SignatureLayout = SignatureLayout()
    block_documents: int = 128


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `doc_id` and `text`.

    `component_id` is the lowest id in the connected component, and the document with that id is kept.
    A text that is null or has no words matches nothing. A row with a null id also matches nothing,
    and is kept with a null component. Rows with the same id share their edges. Texts are never
    truncated, and shingles are compared by 64-bit hashes. Empty input gives empty output, and other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), utf8_bytes("text"))
    schema = "id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    with scratch_tables(docs.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(
            texts.mapInArrow(
                lambda batches: _compute_signatures(batches, similarity), schema
            )
        )
        is_matchable = F.isnotnull("id") & (F.col("n_shingles") > 0)
        by_shingle_set = sketches.where(is_matchable).groupBy(
            "digest", "n_shingles", "signature"
        )
        unique_sets = checkpoint(by_shingle_set.agg(F.min("id").alias("id")))
        components = _with_components(
            unique_sets,
            _find_duplicate_edges(texts, unique_sets, similarity, checkpoint),
        ).select("digest", "component")
        clustered = (
            sketches.where(is_matchable)
            .join(components, "digest")
            .select("id", "n_shingles", "component")
        )
        singletons = sketches.where(~is_matchable).select(
            "id", "n_shingles", F.col("id").alias("component")
        )
        result = materialize(
            clustered.union(singletons).toDF("doc_id", "n_shingles", "component_id")
        )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with all its columns. Rows with a null id are always kept.

    If several rows share the retained id, the tie is broken by content hash, independent of row order.
    """
    components = near_duplicate_components(docs, similarity).where(
        F.isnotnull("doc_id")
    )
    by_id = components.groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = by_id.where(~F.col("kept") | (F.col("n_rows") > 1)).drop("n_rows")
    flagged = join_decisions(docs, F.col("doc_id"), duplicate_ids, "left")
    retained = flagged.where(F.isnull("kept")).select("row")
    if not duplicate_ids.where("kept").isEmpty():
        representatives = (
            flagged.where("kept")
            .groupBy("key")
            .agg(F.min_by("row", content_hash(flagged)))
        )
        retained = retained.union(representatives.drop("key"))
    return retained.select("row.*")


def _find_duplicate_edges(
    texts: DataFrame,
    unique_sets: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materialize,
) -> DataFrame:
    """Return edges (`src`, `dst`) between unique sets that give the same components as all verified pairs."""
    buckets = checkpoint(assign_lsh_buckets(unique_sets, similarity.layout, checkpoint))
    candidates = checkpoint(
        _assign_blocks(texts, unique_sets, buckets, similarity, checkpoint)
    )

    tile_rows = candidates.withColumn(
        "tile", F.explode(F.array_distinct(F.array("block", "second_block")))
    )
    block_edges = checkpoint(
        _verify_candidates(
            tile_rows.withColumns({"component": F.col("id"), "seeks": F.lit(True)}),
            similarity,
        )
    )

    nodes = checkpoint(
        _with_components(
            candidates.select("id", "signature", "block", "n_shingles"), block_edges
        )
    )
    members = checkpoint(
        _find_unresolved_members(buckets, nodes, candidates, similarity, checkpoint)
    )
    candidate_blocks = find_candidate_blocks(
        members, similarity.layout, _BLOCKS_PER_TILE * similarity.block_documents
    )
    probes = checkpoint(
        candidate_blocks.join(nodes.select("id", "component", "n_shingles"), "id")
    )
    contents = candidates.select("id", "signature", "text")
    tile_rows = _assign_probes_to_tiles(probes, nodes, similarity).join(contents, "id")
    return block_edges.union(_verify_candidates(tile_rows, similarity))


def _assign_blocks(
    texts: DataFrame,
    unique_sets: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materialize,
) -> DataFrame:
    """Assign the sets that share a bucket to blocks, grouped by the lowest id in their buckets, and attach their text."""
    bucket_min_ids = buckets.groupBy("bucket").agg(F.min("id").alias("home"))
    groups = (
        join_totals(buckets, bucket_min_ids, "bucket")
        .groupBy("id")
        .agg(F.min("home").alias("home"))
    )
    groups = checkpoint(groups.join(unique_sets.drop("digest"), "id"))
    parts = split_groups(
        groups, "home", _document_weight(similarity), _BLOCK_SHINGLES, F.col("id")
    )
    is_replicated = F.pmod(F.hash("id"), F.lit(_VISITOR_SAMPLE_INTERVAL)) == 0
    replica_part = F.pmod(F.xxhash64("id", "home"), F.col("n_parts"))
    second_part = F.when(is_replicated, replica_part).otherwise(F.col("part"))
    blocks = parts.select(
        "id",
        "n_shingles",
        "signature",
        F.xxhash64("home", "part").alias("block"),
        F.xxhash64("home", second_part).alias("second_block"),
    )
    return (
        sparse_lookup_join(texts, groups.select("id").distinct(), ["id"])
        .distinct()
        .join(blocks, "id")
    )


def _find_unresolved_members(
    buckets: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materialize,
) -> DataFrame:
    """Return the members of buckets that span multiple blocks and components, for `find_candidate_blocks`.

    `is_stray` flags members outside their bucket's largest component that could still match another member.
    """
    component_stats = (
        buckets.join(nodes, "id")
        .groupBy("bucket", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
            F.min("n_shingles").alias("smallest"),
        )
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("main_component"),
        F.min("smallest").alias("smallest"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_undecided"),
    )
    unresolved = checkpoint(
        join_totals(buckets, bucket_stats.where("is_undecided"), "bucket")
    )
    texts = candidates.select("id", "text").join(
        unresolved.select("id").distinct(), "id"
    )
    members = unresolved.join(_with_max_match_size(nodes, texts, similarity), "id")
    passes_size_filter = F.col("largest_partner") >= F.col("smallest")
    is_probe = (
        (F.col("component") != F.col("main_component")) & passes_size_filter
    ).alias("is_stray")
    size = F.col("n_shingles").alias("size")
    passthrough_columns = [
        "bucket",
        "id",
        "signature",
        "block",
        "component",
        "largest_partner",
    ]
    return members.select(*passthrough_columns, size, is_probe)


def _with_max_match_size(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `largest_partner`, an upper bound on the size of any matching set in `texts`.

    The bound holds because a shingle that is unique to one set cannot be part of an intersection.
    """
    shingles = texts.mapInArrow(
        lambda batches: _explode_shingles(batches, similarity), "id long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_frequencies.where(F.col("n") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("n_own"))
    )
    # If an id has several texts, its unique shingles cannot be attributed to one text, so none are counted.
    n_unique = F.when(F.count("*").over(Window.partitionBy("id")) == 1, F.col("n_own"))
    size = F.col("n_shingles")
    min_percent = similarity.min_percent
    max_match_size = (
        F.floor((size - F.zeroifnull(n_unique)) * (100 + min_percent) / min_percent)
        - size
    )
    return nodes.join(unique_counts, "id", "left").withColumn(
        "largest_partner", max_match_size
    )


def _assign_probes_to_tiles(
    probes: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that each contain one block and a bounded subset of the documents that probe it."""
    probe_side = split_groups(
        probes, "block", _document_weight(similarity), _BLOCK_SHINGLES, F.col("id")
    )
    build_side = nodes.join(probe_side.select("block", "part").distinct(), "block")
    columns = ["id", "component", F.xxhash64("block", "part").alias("tile")]
    return probe_side.select(*columns, F.lit(True).alias("seeks")).union(
        build_side.select(*columns, F.lit(False))
    )


def _document_weight(similarity: SimilarityConfig) -> Column:
    """Return a per-document weight that bounds both the shingle count and the document count of a block."""
    return F.greatest(
        "n_shingles", F.lit(_BLOCK_SHINGLES // similarity.block_documents)
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges).rows.toDF("id", "component")
    return nodes.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _verify_candidates(tile_rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = tile_rows.select("tile", "component", "seeks", "signature", "text").groupBy(
        "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, similarity), "src bigint, dst bigint"
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Check the Jaccard similarity of each probe against the tile's rows within the signature radius.

    Returns the edges of a spanning forest over the tile's components.
    """
    components = tile["component"].to_numpy().copy()
    probes = np.flatnonzero(tile["seeks"].to_numpy())
    symbols = similarity.layout.unpack(tile["signature"])
    candidate_mask = similarity.layout.within_radius(symbols[probes], symbols)
    edges = []
    if (candidate_mask & (components[probes, None] != components)).any():
        shingles, offsets = _shingle_sets(tile["text"], similarity.shingle_words)
        codes, uniques = pd.factorize(shingles)
        sizes = np.diff(offsets)
        for probe, matches in zip(probes, candidate_mask, strict=True):
            matches &= (components != components[probe]) & (sizes > 0)
            if matches.any():
                in_probe = np.zeros(len(uniques), bool)
                in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
                intersection = count_by_group(in_probe[codes], offsets)
                matches &= 100 * intersection >= similarity.min_percent * (
                    sizes + sizes[probe] - intersection
                )
                for matched_component in set(components[matches].tolist()):
                    edges.append((components[probe], matched_component))
                    components[components == matched_component] = components[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute the size, digest and MinHash signature of each text's shingle set."""
    multipliers = (
        mix64(np.arange(1, similarity.layout.n_symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for chunk in iter_text_chunks(batches):
        shingles, offsets = _shingle_sets(chunk["text"], similarity.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes32 = mix64(shingles).astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((chunk.num_rows, len(multipliers)), np.uint64)
        for symbol_idx, multiplier in enumerate(multipliers):
            min_hashes[non_empty, symbol_idx] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    blake2b(shingles[start:end], digest_size=16).digest()
                    for start, end in pairwise(offsets)
                ],
                "signature": similarity.layout.pack(mix64(min_hashes)),
            }
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = _shingle_sets(chunk["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "id": chunk["id"].take(group_indices(offsets)),
                "shingle": shingles.view(np.int64),
            }
        )


def _shingle_sets(
    column: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the offsets that delimit each text."""
    texts = TextBuffer(column, lower_ascii=True)
    words = texts.words()
    windows, is_full_window = window_hashes(
        texts.hashes(words), words.bounds, shingle_words
    )
    shingles, offsets = _filter_keeping_group_heads(
        windows, words.bounds, is_full_window
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    return _filter_keeping_group_heads(
        shingles, offsets, shingles != np.roll(shingles, 1)
    )


def _filter_keeping_group_heads(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter `values` by `mask`, always keeping the first of each group, and return them with their new offsets."""
    mask[offsets[offsets < len(values)]] = True
    selected_idx = np.flatnonzero(mask)
    return values[selected_idx], np.searchsorted(selected_idx, offsets)
