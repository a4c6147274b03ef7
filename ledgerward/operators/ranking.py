"""Top-k selection, deduplication and rank-based filters, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*names: str) -> list[Column]:
    """Return the project's standard tie-break order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def top_one(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest `order` values in each group, nulls last.

    Negate an `order` column to get the highest. This uses an aggregate instead of a window, so even
    a heavily skewed group shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in by]
    sort_key = F.struct(*(expr for col in order for expr in (F.isnull(col), col)))
    top_df = df.groupBy(*by).agg(
        F.min_by(F.struct(*value_cols), sort_key).alias("_best")
    )
    return top_df.select(*by, "_best.*").select(*df.columns)


def top_with_ties(totals_df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return all rows of an aggregated DataFrame that have the maximum `measure` in their group."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(measure)))
    return (
        totals_df.withColumn("_place", rank).filter(F.col("_place") == 1).drop("_place")
    )


def exclude_extremes(
    totals_df: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Return the rows whose `measure` is strictly between their group's minimum and maximum.

    Expects an aggregated DataFrame with one row per category in each group.
    """
    window = Window.partitionBy(*by)
    value = F.col(measure)
    is_between = (value > F.min(value).over(window)) & (
        value < F.max(value).over(window)
    )
    return totals_df.withColumn("_inside", is_between).filter("_inside").drop("_inside")


def first_per_key(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `sequence_col`, which must be unique.

    One `min_by` per column keeps numeric columns in a hash aggregate with a map-side combine.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [F.min_by(name, sequence_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based `place`. Each task keeps only `k` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def most_common(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the mode of `columns` and its count `n` per group. Ties go to the smallest value."""
    counts_df = df.groupBy(*by, *columns).agg(F.count("*").alias("n"))
    if by:
        return top_one(counts_df, by, [-F.col("n"), *columns])
    return counts_df.orderBy(F.desc("n"), *ascending(*columns)).limit(1)
