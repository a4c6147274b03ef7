"""A uniform shuffle into exact-size shards (based on Gustedt, "Efficient sampling of random permutations").

Rows are hash-partitioned into parts. The number of rows each part sends to each shard is sampled
first, from the multivariate hypergeometric distribution implied by a uniform permutation. Each part
is then permuted and split by those counts, the pieces are exchanged, and each shard is permuted again.
Only the count matrix is sampled on the driver; the rows are processed with DataFrame expressions.

The permutations depend only on the counts, so they are computed on row numbers. The rows themselves
are shuffled once, into their parts, and joined there to their shard and slot by row number.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.llm.tables import content_hash, pack_row
from ledgerward.session import get_shuffle_partitions

# These bound the matrix size, and therefore everything this module collects or broadcasts.
_MOST_CELLS = 1 << 21
_FEWEST_PARTS = 256
_RANKS_PER_ARRAY = 1 << 16
# Maximum part size for a hash join, which holds the part's slot assignments in task memory.
_MOST_HASHED_ROWS = 1 << 19
# NumPy's hypergeometric samplers require a population below this limit.
_NUMPY_POPULATION = 10**9


def shuffle_into_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    seed: int = 0,
    part_rows: int = 250_000,
) -> DataFrame:
    """Add a zero-based `shard` column and a zero-based, contiguous `slot` index within each shard.

    Shard row counts differ by at most one, regardless of content: null, empty and long texts all count
    as one row. The result depends only on the rows and the seed, so task retries are deterministic.
    The input is counted first and must return the same rows on every scan.

    Rows are hash-partitioned on `key`, which may be null or duplicated. A part skewed by a hot key is
    redistributed over all parts, even if its rows are identical. Duplicate rows are placed independently.
    Empty input gives empty output. All columns are preserved, except that existing `shard` and `slot`
    columns are replaced.
    """
    if not 0 < n_shards <= _MOST_CELLS:
        raise ValueError(f"n_shards must be between 1 and {_MOST_CELLS}")
    rows = rows.drop("shard", "slot")
    salt = F.lit(seed)
    n_parts = min(
        max(math.ceil(rows.count() / part_rows), _FEWEST_PARTS), _MOST_CELLS // n_shards
    )
    parts, sizes = _assign_parts(rows, key, n_parts, part_rows, salt)
    matrix = communication_matrix(sizes, n_shards, seed)
    cumulative_counts = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    cut_points = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(cumulative_counts).alias("part", "cuts")
    )
    assignments = _assign_slots(
        cut_points, n_shards, math.ceil(n_parts / n_shards), salt
    )

    # Spark can join sides partitioned by ID on one of the join keys; hash-partitioned sides would be reshuffled.
    n_tasks = min(
        max(
            get_shuffle_partitions(rows.sparkSession), math.ceil(sum(sizes) / part_rows)
        ),
        n_parts,
    )
    parts, assignments = (
        df.repartitionById(n_tasks, "part") for df in (parts, assignments)
    )
    # Number rows in a deterministic order, so that duplicate rows get different slots.
    window_spec = Window.partitionBy("part").orderBy(content_hash(parts))
    numbered = parts.withColumn("number", F.row_number().over(window_spec))
    # A hash join avoids another sort, but cannot spill if the matrix size limit forces large parts.
    join_strategy = "shuffle_hash" if max(sizes) <= _MOST_HASHED_ROWS else "merge"
    return numbered.join(assignments.hint(join_strategy), ["part", "number"]).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, file_rows: int = 250_000) -> None:
    """Write `shard=S/section=N` partitions, each with one Parquet file of consecutive, sorted slots."""
    sections = sharded.withColumn("section", F.floor(F.col("slot") / file_rows))
    ordered = sections.repartition("shard", "section").sortWithinPartitions(
        "shard", "section", "slot"
    )
    ordered.write.partitionBy("shard", "section").parquet(path)


def communication_matrix(part_sizes: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Sample the number of rows each part sends to each shard. The first shards take the remainder."""
    rng, (base_size, remainder) = np.random.default_rng(seed), divmod(
        sum(part_sizes), n_shards
    )

    def allocate(sizes: list[int], capacity: np.ndarray) -> list[np.ndarray]:
        """Recursively split the shard capacity between the two halves of the given parts."""
        if len(sizes) == 1:
            return [capacity]
        mid = len(sizes) // 2
        left_counts = _sample_shard_counts(capacity, sum(sizes[:mid]), rng)
        return allocate(sizes[:mid], left_counts) + allocate(
            sizes[mid:], capacity - left_counts
        )

    capacity = base_size + (np.arange(n_shards) < remainder)
    return np.array(
        allocate(part_sizes, capacity) if part_sizes else [], np.int64
    ).reshape(-1, n_shards)


def _sample_shard_counts(
    capacity: np.ndarray, n_rows: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many of `n_rows` go to each shard when free slots are filled uniformly at random."""
    remaining_capacity = int(capacity.sum())
    if remaining_capacity < _NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(capacity, n_rows)
    counts = np.zeros_like(capacity)
    for shard, n_free in enumerate(capacity.tolist()):
        remaining_capacity -= n_free
        counts[shard] = n_assigned = _sample_hypergeometric(
            n_free, remaining_capacity, n_rows, rng
        )
        n_rows -= n_assigned
    return counts


def _sample_hypergeometric(
    n_good: int, n_bad: int, n_drawn: int, rng: np.random.Generator
) -> int:
    """Draw one hypergeometric value for any population size, using inverse transform sampling."""
    low = max(0, n_drawn - n_bad)
    high = min(n_drawn, n_good)
    if low == high:
        return low
    mean = n_drawn * n_good / (n_good + n_bad)
    # Truncate the tails: further from the mean, probabilities are too small to affect a float64 sum.
    radius = 10 * math.sqrt(mean) + 20
    counts = np.arange(
        max(low, int(mean - radius)), min(high, int(mean + radius)), dtype=np.float64
    )
    pmf_ratios = (
        (n_good - counts)
        * (n_drawn - counts)
        / ((counts + 1) * (n_bad - n_drawn + counts + 1))
    )
    log_pmf = np.concatenate([[0.0], np.log(pmf_ratios).cumsum()])
    cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
    return int(counts[0]) + int(cdf.searchsorted(rng.random() * cdf[-1]))


def _assign_parts(
    rows: DataFrame, key: str, n_parts: int, part_rows: int, salt: Column
) -> tuple[DataFrame, list[int]]:
    """Assign each `row` to a `part`, and return the result along with the part sizes."""

    def hash_to_part(*cols: Column | str) -> Column:
        return F.pmod(F.xxhash64(salt, *cols), F.lit(n_parts)).cast("int").alias("part")

    def with_sizes(parts: DataFrame) -> tuple[DataFrame, list[int]]:
        counts = dict(parts.groupBy("part").count().collect())
        return parts, [counts.get(part, 0) for part in range(n_parts)]

    parts, sizes = with_sizes(rows.select(pack_row(rows), hash_to_part(key)))
    skew_threshold = 2 * max(part_rows, sum(sizes) / n_parts)
    skewed_parts = [part for part, size in enumerate(sizes) if size > skew_threshold]
    if not skewed_parts:
        return parts, sizes
    # Aggregate duplicate rows before the shuffle, then expand them with a rank that salts each copy.
    is_skewed = F.col("part").isin(skewed_parts)
    copies = _replicate_with_rank(
        parts.filter(is_skewed).groupBy("row").count(), F.col("count")
    )
    redistributed = copies.select("row", hash_to_part(content_hash(parts), "rank"))
    return with_sizes(parts.filter(~is_skewed).union(redistributed))


def _assign_slots(
    cut_points: DataFrame, n_shards: int, n_pieces: int, salt: Column
) -> DataFrame:
    """Assign a `shard` and `slot` to each one-based row `number` of each `part`."""
    all_ranks = _replicate_with_rank(cut_points, F.element_at("cuts", -1))
    row_numbers = all_ranks.select(
        "part", (F.col("rank") + 1).cast("int").alias("number")
    )
    random_order = Window.partitionBy("part").orderBy(
        F.xxhash64(salt, "part", "number"), "number"
    )
    permuted = row_numbers.withColumn("rank", F.row_number().over(random_order) - 1)
    routed = _route_to_shards(
        permuted.join(F.broadcast(cut_points), "part"), n_shards, n_pieces, salt
    )

    # Permute each shard in pieces so that no task sorts a whole shard. Piece sizes follow from the matrix alone.
    piece_sizes = (
        _route_to_shards(all_ranks, n_shards, n_pieces, salt)
        .groupBy("shard", "piece")
        .count()
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    piece_offsets = F.broadcast(
        piece_sizes.select("shard", "piece", first_slot.alias("first_slot"))
    )
    position = (
        F.row_number().over(
            Window.partitionBy("shard", "piece").orderBy("draw", "part", "rank")
        )
        - 1
    )
    positioned = routed.withColumn("place", position).join(
        piece_offsets, ["shard", "piece"]
    )
    return positioned.select(
        "part", "number", "shard", (F.col("first_slot") + F.col("place")).alias("slot")
    )


def _replicate_with_rank(rows: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times with a zero-based `rank`. Large counts are spread across tasks."""
    last_rank = count - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), last_rank, F.lit(_RANKS_PER_ARRAY)))
    chunks = rows.filter(last_rank >= 0).withColumn("first", chunk_starts)
    ranks = F.sequence(
        "first", F.least(last_rank, F.col("first") + _RANKS_PER_ARRAY - 1)
    )
    return chunks.repartition(get_shuffle_partitions(rows.sparkSession)).withColumn(
        "rank", F.explode(ranks)
    )


def _route_to_shards(
    ranked: DataFrame, n_shards: int, n_pieces: int, salt: Column
) -> DataFrame:
    """Find each rank's `shard` by binary search over its part's `cuts`, and add a random sort key."""
    routed = ranked.withColumn("shard", F.lit(0))
    for bit in reversed(range(n_shards.bit_length())):
        candidate = F.col("shard") + (1 << bit)
        is_past_cut = F.get("cuts", candidate - 1) <= F.col("rank")
        routed = routed.withColumn(
            "shard", F.when(is_past_cut, candidate).otherwise(F.col("shard"))
        )
    sort_key = F.xxhash64(salt, "shard", "part", F.col("rank").cast("bigint"))
    return routed.drop("cuts").withColumns(
        {"draw": sort_key, "piece": F.pmod(sort_key, F.lit(n_pieces))}
    )
