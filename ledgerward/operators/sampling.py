"""Deterministic random splits and samples that depend only on the data and the seed.

`randomSplit` and `sampleBy` depend on row position within a partition, so their results change with
cluster size. Here the random value is a hash of the row, or of its position in its source file,
which also keeps results consistent across task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.categories import encode, first_match
from ledgerward.session import get_shuffle_partitions

_DRAW_BITS = 53
COPIES_PER_TASK = 100_000


def uniform_draw(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the column values."""
    hash_value = F.xxhash64(F.lit(seed).cast("bigint"), *columns)
    return F.shiftrightunsigned(hash_value, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)


def parquet_row_key() -> Column:
    """Return a unique key for rows read directly from Parquet, stable even if the files are moved."""
    return F.struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def with_random_draw(
    df: DataFrame, seed: int, unique_key: Column | str | None = None
) -> DataFrame:
    """Add `draw`, uniform in [0, 1) and independent for every row, including duplicates.

    With a `unique_key` this needs no shuffle. Without one, duplicate rows are numbered first.
    """
    if unique_key is not None:
        return df.withColumn("draw", uniform_draw([unique_key], seed))
    # The hash skips nulls, so add null flags to distinguish rows that differ only in null positions.
    hash_cols = [*df.columns, *map(F.isnull, df.columns), "copy_no"]
    return number_copies(df).select(
        *df.columns, uniform_draw(hash_cols, seed).alias("draw")
    )


def number_copies(df: DataFrame, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add `copy_no`, a zero-based index within each set of duplicate rows.

    Duplicates are counted map-side and then exploded back into rows. A row with more than
    `per_task` duplicates is exploded in chunks, which are distributed across the cluster.
    """
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    single_chunk_df = counts_df.filter(n_copies <= per_task).withColumn(
        "_first", F.lit(0)
    )
    multi_chunk_df = (
        counts_df.filter(n_copies > per_task)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(per_task)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + per_task, n_copies) - 1
    )
    return single_chunk_df.union(multi_chunk_df).select(
        *df.columns, F.explode(copy_indices).alias("copy_no")
    )


def assign_split(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform `draw` to a split name. The weights need not sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative, nor all 0: {dict(weights)}")
    upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
    return first_match(
        (draw < bound / total, split) for split, bound in upper_bounds
    ).otherwise(list(weights)[-1])


def split_rows(
    df: DataFrame,
    weights: Mapping[str, float],
    seed: int,
    unique_key: Column | None = None,
) -> DataFrame:
    """Randomly assign each row to a split in proportion to `weights`, adding its name as `side`."""
    draws_df = with_random_draw(df, seed, unique_key)
    return draws_df.withColumn("side", assign_split(F.col("draw"), weights)).drop(
        "draw"
    )


def sample_by_class(
    df: DataFrame,
    column: str,
    fractions: Mapping,
    seed: int,
    unique_key: Column | None = None,
) -> DataFrame:
    """Take a stratified sample with per-class probabilities. Unlisted classes are excluded."""
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"give each class a fraction from 0 to 1: {dict(fractions)}")
    probability = encode(F.col(column), fractions)
    eligible_df = df.filter(F.col(column).isin(*fractions))
    return (
        with_random_draw(eligible_df, seed, unique_key)
        .filter(F.col("draw") < probability)
        .drop("draw")
    )
