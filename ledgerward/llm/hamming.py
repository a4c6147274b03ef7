"""A multi-index Hamming join of b-bit signatures (based on Norouzi, Punjani and Fleet, CVPR 2012).

A signature is a vector of b-bit symbols, split into chunks. If two signatures differ in fewer than
`n_chunks * (chunk_errors + 1)` symbols, then by the pigeonhole principle they differ in at most
`chunk_errors` symbols of some chunk. Each chunk is therefore indexed once per combination of
`chunk_errors` positions, with those positions masked out, so every pair within the radius collides
in at least one bucket.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.tables import Materialize, join_totals
from ledgerward.llm.texts import to_list_array

_COMPARE_BATCH_ROWS = 32


@dataclass(frozen=True)
class SignatureLayout:
    """Defines how signatures are split into chunks. Each chunk is packed into one 64-bit integer.

    The default has 100 symbols and a radius of 39. The MinHash signatures of two sets with a
    similarity of exactly 0.8 exceed that radius with probability 4e-6. Bucket keys are derived from
    48 bits, so for up to 10^12 documents there are fewer random collisions than documents.
    """

    n_chunks: int = 20
    chunk_symbols: int = 5
    symbol_bits: int = 12
    chunk_errors: int = 1

    def __post_init__(self):
        if self.symbol_bits > 16 or self.chunk_symbols * self.symbol_bits > 63:
            raise ValueError("a symbol has at most 16 bits, and a chunk at most 63")
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("a chunk must have more symbols than errors")

    @property
    def n_symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def masks(self) -> list[int]:
        """Return one bitmask per combination of error positions in a chunk, selecting the other symbols."""
        shift_combinations = combinations(
            self._shifts().tolist(), self.chunk_symbols - self.chunk_errors
        )
        return [
            sum(self._symbol_mask() << shift for shift in shifts)
            for shifts in shift_combinations
        ]

    def pack(self, hashes: np.ndarray) -> pa.ListArray:
        """Pack the low bits of a hash matrix into one signature per row."""
        symbols = (
            (hashes & self._symbol_mask())
            .astype(np.int64)
            .reshape(-1, self.chunk_symbols)
        )
        return to_list_array(
            (symbols << self._shifts()).sum(axis=1),
            np.arange(len(hashes) + 1) * self.n_chunks,
        )

    def unpack(self, signatures: pa.ChunkedArray) -> np.ndarray:
        """Unpack signatures into a symbol matrix with one row per signature."""
        chunks = signatures.combine_chunks().flatten().to_numpy()
        symbols = chunks[:, None] >> self._shifts() & self._symbol_mask()
        return symbols.astype(np.uint16).reshape(-1, self.n_symbols)

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking which pairs of `left` and `right` rows are within the radius."""
        is_within_radius = np.empty((len(left), len(right)), bool)
        for start in range(0, len(left), _COMPARE_BATCH_ROWS):
            batch = slice(start, start + _COMPARE_BATCH_ROWS)
            is_within_radius[batch] = (left[batch, None] != right).sum(
                axis=2, dtype=np.uint16
            ) <= self.radius
        return is_within_radius

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.symbol_bits

    def _symbol_mask(self) -> int:
        return (1 << self.symbol_bits) - 1


def assign_lsh_buckets(
    signatures: DataFrame, layout: SignatureLayout, checkpoint: Materialize
) -> DataFrame:
    """Bucket each `id` by its `signature`, returning `bucket` and `id` for buckets with multiple entries.

    Signatures that match on an entire chunk would collide once per mask, so buckets that have the
    same most frequent chunk are merged.
    """
    chunks = signatures.select(
        "id", F.posexplode("signature").alias("chunk_no", "chunk")
    )
    masked = chunks.withColumn("mask", F.explode(F.array(*map(F.lit, layout.masks()))))
    key = F.xxhash64(
        "chunk_no", "mask", F.col("chunk").bitwiseAND(F.col("mask"))
    ).alias("key")
    entries = masked.select(key, F.hash("chunk_no", "chunk").alias("whole"), "id")
    duplicate_keys = (
        entries.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    collisions = checkpoint(join_totals(entries, duplicate_keys, "key"))
    chunk_counts = collisions.groupBy("key", "whole").agg(
        F.count("*").alias("n"), F.min("id").alias("first")
    )
    most_frequent = F.max(F.struct("n", F.xxhash64("whole", "first").alias("name")))
    bucket_ids = chunk_counts.groupBy("key").agg(most_frequent["name"].alias("bucket"))
    return join_totals(collisions, bucket_ids, "key").select("bucket", "id").distinct()


def find_candidate_blocks(
    members: DataFrame, layout: SignatureLayout, tile_side: int
) -> DataFrame:
    """Find unresolved pairs within the radius in which at least one member has `is_stray` set.

    `members` has `bucket`, `id`, `signature` and `is_stray`. A pair is unresolved if its members
    differ in both `component` and `block`, and neither's `size` exceeds the other's
    `largest_partner`. Each pair is reported as the `id` of an `is_stray` member and the other
    member's `block`, which keeps the output small when there are many neighbours. Each bucket is
    compared in tiles of about `tile_side` members per side, so buckets can be arbitrarily large.
    """
    grid_sizes = members.groupBy("bucket").agg(
        F.ceil(F.count_if("is_stray") / tile_side).alias("n_rows"),
        F.ceil(F.count("*") / tile_side).alias("n_columns"),
    )

    def hash_partition(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_col))

    def assign_tile(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_query).alias("seeks")
        )

    rows, columns = (
        F.sequence(F.lit(0), F.col(name) - 1) for name in ("n_rows", "n_columns")
    )
    as_candidate = F.transform(
        rows, lambda row: assign_tile(row, hash_partition("n_columns"), False)
    )
    as_query = F.transform(
        columns, lambda column: assign_tile(hash_partition("n_rows"), column, True)
    )
    assignments = F.inline(
        F.when(F.col("is_stray"), F.concat(as_candidate, as_query)).otherwise(
            as_candidate
        )
    )
    replicated = join_totals(
        members, grid_sizes.filter(F.col("n_rows") > 0), "bucket"
    ).select(*members.columns, assignments)
    # Group by a hash: with `bucket` as a grouping key, Spark would reuse the join's partitioning and
    # process an entire bucket in one task.
    tiles = replicated.withColumn(
        "tile", F.xxhash64("bucket", "row", "column")
    ).groupBy("tile")
    matches = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, layout), "id bigint, blocks array<bigint>"
    )
    blocks = F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")
    return (
        matches.groupBy("id")
        .agg(blocks)
        .select("id", F.explode("blocks").alias("block"))
    )


def _compare_tile(tile: pa.Table, layout: SignatureLayout) -> pa.Table:
    queries = tile.filter(tile["seeks"])
    candidates = tile.filter(pc.invert(tile["seeks"]))
    column_names = ("id", "component", "block", "size", "largest_partner", "is_stray")
    left = {name: queries[name].to_numpy()[:, None] for name in column_names}
    right = {name: candidates[name].to_numpy() for name in column_names}
    is_match = layout.within_radius(
        layout.unpack(queries["signature"]), layout.unpack(candidates["signature"])
    )
    is_match &= (left["component"] != right["component"]) & (
        left["block"] != right["block"]
    )
    is_match &= (left["size"] <= right["largest_partner"]) & (
        right["size"] <= left["largest_partner"]
    )
    is_match &= ~right["is_stray"] | (left["id"] < right["id"])
    matched_rows = np.flatnonzero(is_match.any(axis=1))
    blocks = pa.array(
        [np.unique(right["block"][is_match[row]]) for row in matched_rows],
        pa.list_(pa.int64()),
    )
    return pa.table({"id": queries["id"].take(matched_rows), "blocks": blocks})
