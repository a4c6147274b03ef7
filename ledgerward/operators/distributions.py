"""Histograms and kernel density estimates, computed as DataFrames for plotting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import is_finite
from ledgerward.operators.counting import count_by
from ledgerward.operators.joins import lookup_join
from ledgerward.workspace import store

# The KDE grid extends this many bandwidths beyond the minimum and maximum values.
_KDE_MARGIN = 3
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-15


def histogram(rows: DataFrame, column: str, by: Sequence[str], bins: int) -> DataFrame:
    """Compute equal-width bins over each group's range: `bin`, `lo`, `hi`, `n` and `density`.

    Empty bins are included, the maximum falls in the last bin, and each group's density integrates
    to 1. A group with a single distinct value gets a range of width 1 centered on that value.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    values_df = _finite_values(rows, column, by)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = store(
        values_df.groupBy(*by).agg(
            (F.min("value") - padding).alias("start"),
            (F.max("value") + padding).alias("end"),
            F.count("*").alias("total"),
        )
    )
    start = F.col("start")
    span = F.col("end") - F.col("start")
    bin_idx = F.col("bin")
    assigned_bin = F.least(
        F.floor((F.col("value") - start) * bins / span), F.lit(bins - 1)
    )
    group_cols = ranges.rows.columns
    binned_df = lookup_join(values_df, ranges, by).select(
        *group_cols, assigned_bin.cast("int").alias("bin"), F.lit(1).alias("n")
    )
    all_bins_df = ranges.rows.select(
        *group_cols, _explode_range(bins).alias("bin"), F.lit(0).alias("n")
    )
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts_df.select(
        *by,
        "bin",
        (start + bin_idx * span / bins).alias("lo"),
        (start + (bin_idx + 1) * span / bins).alias("hi"),
        "n",
        (F.col("n") / F.col("total") / (span / bins)).alias("density"),
    )


def density_curve(
    rows: DataFrame, column: str, by: Sequence[str], points: int
) -> DataFrame:
    """Compute a Gaussian KDE per group, with Scott's bandwidth: `grid_no`, `x` and `density`.

    Groups with fewer than two distinct values are omitted. Duplicate values are pre-aggregated, and
    each kernel is evaluated only at the grid points within its cutoff. The bandwidth shrinks as the
    data grows, so on large inputs each value affects few grid points.
    """
    if points < 2:
        raise ValueError(f"a curve needs at least two points, not {points}")
    values_df = _finite_values(rows, column, by)
    scott_bw = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    grid_min = F.min("value") - scott_bw * _KDE_MARGIN
    grid_max = F.max("value") + scott_bw * _KDE_MARGIN
    grids = values_df.groupBy(*by).agg(
        F.count("*").alias("total"),
        F.when(F.min("value") < F.max("value"), scott_bw).alias("bandwidth"),
        grid_min.alias("start"),
        ((grid_max - grid_min) / (points - 1)).alias("step"),
    )
    grids = store(grids.filter(F.col("bandwidth") > 0))

    value, bandwidth, start, step = map(F.col, ["value", "bandwidth", "start", "step"])
    grid_position = (value - start) / step
    kernel_radius = bandwidth * _KERNEL_CUTOFF / step
    grid_indices = F.sequence(
        F.greatest(F.floor(grid_position - kernel_radius), F.lit(0)).cast("int"),
        F.least(F.ceil(grid_position + kernel_radius), F.lit(points - 1)).cast("int"),
    )
    x = start + F.col("grid_no") * step
    z = (x - value) / bandwidth
    group_cols = grids.rows.columns
    kernels_df = (
        lookup_join(count_by(values_df, *by, "value"), grids, by)
        .withColumn("grid_no", F.explode(grid_indices))
        .select(
            *group_cols, "grid_no", (F.exp(z * z / -2) * F.col("n")).alias("height")
        )
    )
    full_grid_df = grids.rows.select(
        *group_cols, _explode_range(points).alias("grid_no"), F.lit(0.0)
    )
    sums_df = (
        kernels_df.union(full_grid_df)
        .groupBy(*group_cols, "grid_no")
        .agg(F.sum("height").alias("height"))
    )
    density = F.col("height") / (F.col("total") * bandwidth * math.sqrt(2 * math.pi))
    thresholded_density = F.when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
    return sums_df.select(
        *by, "grid_no", x.alias("x"), thresholded_density.alias("density")
    )


def _finite_values(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    values_df = rows.select(*by, F.col(column).cast("double").alias("value"))
    return values_df.filter(is_finite(F.col("value")))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
