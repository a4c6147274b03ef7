"""Summary statistics with exact quartiles.

Spark's built-in `percentile` holds all the distinct values of a group in one task's memory. Here
value counts are computed first, and the quartiles are derived from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerward.functions.numbers import finite_or_null
from ledgerward.functions.rows import stack_rows
from ledgerward.operators.counting import count_by
from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import running_totals
from ledgerward.session import create_local_df
from ledgerward.workspace import Stored, store

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ["mean", "std", "minimum", *QUARTILES, "maximum"]

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
_WHISKER_IQR_FACTOR = 1.5


def describe(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a column's count, mean, sample standard deviation, min, max and quartiles per group."""
    return _summarize(_value_counts(rows, column, by), by)


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns in one scan, returning one row each with `kind`, counts and the `STATISTICS`.

    `n_missing` counts nulls, NaN and infinities, `n` counts the remaining values, and `n_distinct`
    is their distinct count. The statistics are null for text columns.
    """
    numeric_flags = [
        isinstance(rows.schema[name].dataType, NumericType) for name in columns
    ]
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    unpivot_exprs = [
        (
            (position, F.col(name).cast("double"), null_string)
            if numeric_flags[position]
            else (position, null_double, F.col(name).cast("string"))
        )
        for position, name in enumerate(columns)
    ]
    long_df = rows.select(stack_rows(["position", "value", "text"], unpivot_exprs))
    counts_df = count_by(
        long_df, "position", finite_or_null(F.col("value")).alias("value"), "text"
    )
    # Add a zero count for every column so it still appears in the result when the input is empty.
    zero_counts = [(position, None, None, 0) for position in range(len(columns))]
    counts_df = counts_df.union(
        create_local_df(
            rows.sparkSession, zero_counts, "p int, v double, t string, n long"
        )
    )

    has_value = F.isnotnull("value") | F.isnotnull("text")
    split_counts_df = counts_df.withColumns(
        {
            "n": F.when(has_value, F.col("n")).otherwise(0),
            "n_missing": F.when(has_value, 0).otherwise(F.col("n")),
        }
    )
    count_aggs = [
        F.sum("n_missing").alias("n_missing"),
        F.count_if(has_value).alias("n_distinct"),
    ]
    summary_df = _summarize(
        _with_weighted_value(split_counts_df),
        ["position"],
        order=["value", "text"],
        extra=count_aggs,
    )
    column_types = ["number" if is_numeric else "text" for is_numeric in numeric_flags]
    return summary_df.select(
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        F.lit(column_types)[F.col("position")].alias("kind"),
        "n",
        "n_missing",
        "n_distinct",
        *STATISTICS,
    )


def box_stats(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whisker endpoints and the outlier count."""
    counts = store(_value_counts(rows, column, by))
    quartiles_df = _summarize(counts, by).select(*by, *QUARTILES)
    value = F.col("value")
    fence_offset = (F.col("q3") - F.col("q1")) * _WHISKER_IQR_FACTOR
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        lookup_join(counts.rows, quartiles_df, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, value)).alias("whisker_lo"),
            F.max(F.when(is_inlier, value)).alias("whisker_hi"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def estimate_quartiles(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Approximate each column's quartiles per group using mergeable sketches.

    This takes one pass and one small shuffle. Each estimate is a finite value from the input, with
    a rank error below `rank_error * n`.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")

    def estimate_column(name: str) -> Column:
        value = finite_or_null(F.col(name))
        percentiles = F.percentile_approx(
            value, list(QUARTILES.values()), int(2 / rank_error)
        )
        quartiles = [
            F.get(percentiles, i).alias(label) for i, label in enumerate(QUARTILES)
        ]
        return F.struct(
            F.lit(name).alias("column_name"), F.count(value).alias("n"), *quartiles
        )

    estimates_df = rows.groupBy(*by).agg(
        F.array(*map(estimate_column, columns)).alias("_estimates")
    )
    return estimates_df.select(*by, F.inline("_estimates"))


def _value_counts(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    values_df = rows.select(*by, finite_or_null(F.col(column)).alias("value"))
    return _with_weighted_value(
        count_by(values_df.filter(F.isnotnull("value")), *by, "value")
    )


def _with_weighted_value(counts_df: DataFrame) -> DataFrame:
    """Add `mass`, each value multiplied by its count."""
    return counts_df.withColumn("mass", F.col("value") * F.col("n"))


def _summarize(
    counts: DataFrame | Stored,
    by: Sequence[str],
    order: Sequence[str] = ("value",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate `value`, `n` and `mass` per group into `n`, the `STATISTICS` and `extra` aggregates."""
    cumulative_df = running_totals(
        counts, by, [F.asc(name) for name in order], ["n", "mass"]
    )
    value, n = F.col("value"), F.sum("n")
    deviation = value - F.try_divide("mass_total", "n_total")
    sum_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        F.sum(deviation * deviation * F.col("n"))
    )
    return cumulative_df.groupBy(*by).agg(
        n.alias("n"),
        F.try_divide(F.sum("mass"), n).alias("mean"),
        F.when(n > 1, F.sqrt(sum_squares / (n - 1))).alias("std"),
        F.min(value).alias("minimum"),
        *(_quantile(q).alias(name) for name, q in QUARTILES.items()),
        F.max(value).alias("maximum"),
        *extra,
    )


def _quantile(q: float) -> Column:
    """Return an aggregate that interpolates the sorted values at zero-based position `q * (n - 1)`."""
    position = (F.col("n_total") - 1) * q
    lower = F.min(F.when(F.col("n_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_so_far") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)
