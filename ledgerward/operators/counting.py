"""Counts, percentages, rates and crosstabs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.functions.numbers import percent
from ledgerward.functions.rows import stack_rows
from ledgerward.operators.joins import join_null_safe

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count `n` for each observed combination of the keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def with_percent(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `pct`, each count `n` as a percentage of its group total. Expects aggregated counts."""
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts_df.withColumn("pct", percent(F.col("n"), total))


def count_labels(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Return `n` and `pct` for each of `labels` per group, with 0 for labels that do not occur."""
    label_sums = [F.sum(F.when(F.col(column) == label, weight)) for label in labels]
    wide_df = df.groupBy(*by).agg(
        F.array(*map(F.zeroifnull, label_sums)).alias("_counts")
    )
    counts = [F.col("_counts")[i] for i in range(len(labels))]
    total = sum(counts)
    label_rows = [
        (label, n, percent(n, total)) for label, n in zip(labels, counts, strict=True)
    ]
    return wide_df.select(*by, stack_rows([column, "n", "pct"], label_rows))


def pivot_counts(
    df: DataFrame, row_key: str, column: str, column_names: Mapping
) -> DataFrame:
    """Pivot counts in a single aggregation. `column_names` maps each value to its output column."""
    count_exprs = [
        F.count_if(F.col(column) == value).alias(name)
        for value, name in column_names.items()
    ]
    return df.groupBy(row_key).agg(*count_exprs)


def crosstab_shares(
    df: DataFrame, by: Sequence[str], row_key: str, column_key: str
) -> DataFrame:
    """Build a long-format crosstab per group, with each cell's `n` and `share` of its row total.

    Each crosstab covers every row key and column key in its group, so empty cells appear as 0.
    The input is aggregated once, and the empty cells are derived from those counts.
    """
    counts_df = count_by(df, *by, row_key, column_key)
    row_totals_df = counts_df.groupBy(*by, row_key).agg(F.sum("n").alias("_row_total"))
    column_totals_df = counts_df.groupBy(*by, column_key).agg(
        F.sum("n").alias("_column_total")
    )
    # Referencing both totals keeps the three reads of `counts_df` identical, so they reuse one shuffle.
    cells_df = join_null_safe(
        row_totals_df, column_totals_df.filter(F.col("_column_total") > 0), by
    )
    crosstab_df = join_null_safe(
        cells_df, counts_df, [*by, row_key, column_key], "left"
    )
    n = F.zeroifnull("n")
    share = n / F.col("_row_total")
    return crosstab_df.select(
        *by, row_key, column_key, n.alias("n"), share.alias("share")
    )


def event_rates(
    df: DataFrame, event: Column, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Compute each named cohort's size `n`, `n_events` and `pct` in one pass. Cohorts may overlap."""
    cohort_aggs = [
        F.struct(
            F.lit(name).alias("cohort"),
            F.count_if(in_cohort).alias("n"),
            F.count_if(in_cohort & event).alias("n_events"),
        )
        for name, in_cohort in cohorts.items()
    ]
    cohort_counts_df = df.agg(F.array(*cohort_aggs).alias("_cohorts")).select(
        F.inline("_cohorts")
    )
    return cohort_counts_df.withColumn("pct", percent(F.col("n_events"), F.col("n")))


def estimate_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the distinct non-null count with HyperLogLog.

    The estimate of an unmerged sketch depends on row order. Merging the sketch with itself makes
    the estimate depend only on the set of values.
    """
    sketch = F.hll_sketch_agg(column, _SKETCH_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
