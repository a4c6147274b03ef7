"""Correlation matrices.

Each task reduces its rows to central moments with NumPy, and Spark merges the partial results. One
aggregate per column pair would give the same numbers, but its hundreds of aggregation buffers
exceed Spark's codegen limits, and `pyspark.ml` does not support pairwise deletion of missing values.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.operators.blocks import iter_blocks

_ROWS_PER_BLOCK = 250_000
_SIDE_FIELDS = ("mean", "squares", "min", "max")
_MOMENT_FIELDS = [
    "a",
    "b",
    "n",
    "products",
    *(f"{f}_{side}" for side in "ab" for f in _SIDE_FIELDS),
]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of columns.

    Returns `column_a`, `column_b`, `n` and `correlation`. Each pair uses the `n` rows in which both
    values are finite. The coefficient is null if either column is constant over those rows.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    moments_df = numeric_df.mapInArrow(
        _block_moments, ", ".join(f"{f} double" for f in _MOMENT_FIELDS)
    )

    # Each block contributes its own moments, plus a correction for its offset from the global mean.
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(mean: Column) -> Column:
        return mean - F.sum(mean * n).over(pair_window) / F.sum(n).over(pair_window)

    def centered_norm(side: str) -> Column:
        sum_squares = F.sum(F.col(f"squares_{side}") + n * F.pow(f"offset_{side}", 2))
        return F.when(F.min(f"min_{side}") < F.max(f"max_{side}"), F.sqrt(sum_squares))

    comoment = F.sum(F.col("products") + n * F.col("offset_a") * F.col("offset_b"))
    upper_triangle_df = (
        moments_df.withColumns(
            {f"offset_{side}": mean_offset(F.col(f"mean_{side}")) for side in "ab"}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.try_divide(comoment, centered_norm("a") * centered_norm("b")).alias("r"),
        )
    )
    return _expand_to_full_matrix(upper_triangle_df, columns)


def _expand_to_full_matrix(
    upper_triangle_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Mirror the upper triangle and fill in the pairs that have no complete observations."""
    size = len(columns)
    cell_id = F.col("id")
    r = F.col("r")
    row_idx = F.floor(cell_id / size)
    col_idx = cell_id % size
    cells_df = upper_triangle_df.sparkSession.range(
        size * size, numPartitions=1
    ).withColumns(
        {
            "a": F.least(row_idx, col_idx).cast("double"),
            "b": F.greatest(row_idx, col_idx).cast("double"),
        }
    )
    column_names = F.lit(list(columns))
    # Correct for rounding error: clamp coefficients to [-1, 1] and keep the diagonal at exactly 1.
    clamped_r = F.when((F.abs(r) > 1) | (row_idx == col_idx), F.signum(r)).otherwise(r)
    return cells_df.join(upper_triangle_df, ["a", "b"], "left").select(
        column_names[row_idx].alias("column_a"),
        column_names[col_idx].alias("column_b"),
        F.zeroifnull("n").cast("bigint").alias("n"),
        clamped_r.alias("correlation"),
    )


def _block_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the moments of every column pair, one block of rows at a time.

    Rows with no missing values, usually nearly all, need only one matrix product for all pairs.
    """
    for table in iter_blocks(batches, _ROWS_PER_BLOCK):
        block = np.array([column.to_numpy() for column in table.columns])
        pairs = list(combinations_with_replacement(range(len(block)), 2))
        is_complete = np.isfinite(block).all(axis=0)
        moments = _pair_moments(block[:, is_complete], list(range(len(block))), pairs)
        incomplete_block = block[:, ~is_complete]
        for pair in pairs:
            pair_values = incomplete_block[list(pair)]
            moments += _pair_moments(
                pair_values[:, np.isfinite(pair_values).all(axis=0)], pair, [(0, 1)]
            )
        if moments:
            yield pa.record_batch(
                list(np.array(moments, dtype=float).T), names=_MOMENT_FIELDS
            )


def _pair_moments(
    block: np.ndarray, column_indices: Sequence[int], pairs: Sequence[tuple]
) -> list:
    """Return `_MOMENT_FIELDS` rows for an all-finite block of the columns at `column_indices`."""
    n = block.shape[1]
    if n == 0:
        return []
    means = block.mean(axis=1)
    centered = block - means[:, None]
    comoments = np.einsum("ik,jk->ij", centered, centered)
    stats = np.array(
        [means, comoments.diagonal(), block.min(axis=1), block.max(axis=1)]
    ).T
    return [
        [column_indices[a], column_indices[b], n, comoments[a, b], *stats[a], *stats[b]]
        for a, b in pairs
    ]
