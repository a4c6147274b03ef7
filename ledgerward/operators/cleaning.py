"""Data cleaning: row filtering, imputation, categorical encoding and standardization."""

import operator
import random
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.categories import encode
from ledgerward.functions.numbers import is_finite
from ledgerward.operators.joins import attach_scalars

# Round fill values to this many decimals to remove floating-point noise from the summation order,
# which could otherwise make downstream rounding nondeterministic.
_FILL_VALUE_DECIMALS = 10


def is_complete(df: DataFrame, ignoring: Sequence[str] = ()) -> Column:
    """Return whether a row has no null, NaN or infinity outside the ignored columns. Never null."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in ignoring}
    not_null_checks = [F.isnotnull(name) for name in dtypes]
    finite_checks = [
        is_finite(F.col(name))
        for name, dtype in dtypes.items()
        if dtype in ("float", "double")
    ]
    return reduce(operator.and_, not_null_checks + finite_checks)


def drop_missing(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null, NaN or infinity outside the ignored columns."""
    return df.filter(is_complete(df, ignoring))


def drop_values(df: DataFrame, excluded_values: Mapping[str, str]) -> DataFrame:
    """Drop rows where any column equals its value in `excluded_values`. Nulls are kept."""
    conditions = [
        F.col(name).eqNullSafe(value) for name, value in excluded_values.items()
    ]
    return df.filter(~reduce(operator.or_, conditions))


def encode_categories(
    df: DataFrame, encodings: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Map each column in `encodings` to its integer codes. Unknown categories become null."""
    return df.withColumns(
        {name: encode(F.col(name), codes) for name, codes in encodings.items()}
    )


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill a column's nulls with the mean of its non-null values."""
    return _fill_with_aggregate(df, column, F.avg(column))


def impute_random(df: DataFrame, column: str, seed: int) -> DataFrame:
    """Fill a column's nulls with a single value sampled uniformly within one standard deviation of the mean."""
    n_stddevs = random.Random(seed).uniform(-1, 1)
    return _fill_with_aggregate(
        df, column, F.avg(column) + F.stddev_samp(column) * n_stddevs
    )


def _fill_with_aggregate(df: DataFrame, column: str, agg_expr: Column) -> DataFrame:
    fill_value = df.agg(F.round(agg_expr, _FILL_VALUE_DECIMALS)).scalar()
    return df.withColumn(column, F.coalesce(column, fill_value))


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores using the population standard deviation; `columns` maps input to output names.

    Constant columns yield 0 and nulls are preserved. The moments of all columns are computed in one
    aggregation and attached as a scalar subquery, so the input rows are never shuffled.
    """
    moment_exprs = [
        F.struct(
            F.avg(name).alias("mean"),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias("std"),
        ).alias(f"_{name}_moments")
        for name in columns
    ]
    with_moments_df = attach_scalars(df, df.agg(*moment_exprs))

    def z_score(name: str) -> Column:
        moments = F.col(f"_{name}_moments")
        scaled = F.try_divide(F.col(name) - moments["mean"], moments["std"])
        return F.when(F.isnotnull(name), F.coalesce(scaled, F.lit(0.0)))

    z_scores = [
        z_score(name).alias(output_name) for name, output_name in columns.items()
    ]
    return with_moments_df.select(*df.columns, *z_scores)
