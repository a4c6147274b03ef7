"""Global row numbers and running totals, without shuffling all rows to a single partition.

Both range-partition the data, compute within each partition, and add an offset for the preceding
partitions. Spark picks the range boundaries from a random sample, so the partitioned data is
checkpointed before it is read twice.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerward.operators.joins import lookup_join
from ledgerward.session import get_shuffle_partitions
from ledgerward.workspace import Stored, truncate_lineage, store

TASK_ROWS_SETTING = "spark.ledgerward.singleTaskRows"
DEFAULT_TASK_ROWS = 250_000

# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition ID above.
_PARTITION_ID_SHIFT = 33
# Spark pads part-file numbers to five digits; with more partitions, files would not sort by name.
_MAX_RANGES = 100_000
_LOW_CARDINALITY_LIMIT = 32


def fits_one_task(table: Stored) -> bool:
    """Return whether a materialized table has at most `spark.ledgerward.singleTaskRows` rows."""
    conf = table.rows.sparkSession.conf
    return table.n_rows <= int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers from `start`. Ties are ordered arbitrarily.

    The result is globally sorted by `order` across partitions, so writing it produces sorted files.
    """
    # Using the input partition ID as the last key lets a hot value span several partitions. Their
    # number is fixed because duplicates compress so well that AQE would coalesce them again.
    n_partitions = min(get_shuffle_partitions(rows.sparkSession), _MAX_RANGES)
    sorted_df = truncate_lineage(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(n_partitions, *order, "_origin")
        .sortWithinPartitions(*order)
        .select(*rows.columns, F.monotonically_increasing_id().alias("_id"))
    )
    partition_id = F.shiftright("_id", _PARTITION_ID_SHIFT).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    local_index = F.col("_id") % (1 << _PARTITION_ID_SHIFT)
    return sorted_df.select((partition_offset + local_index).alias(name), *rows.columns)


def dense_index(rows: DataFrame, column: str, name: str, start: int = 0) -> DataFrame:
    """Map a column's distinct non-null values to consecutive integer codes, in ascending order."""
    distinct_df = rows.select(column).filter(F.isnotnull(column)).distinct()
    return with_row_index(distinct_df, [column], name, start).select(column, name)


def dense_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in the numeric `columns` with its zero-based dense rank in that column.

    Values are compared as doubles. The distinct values of all columns are ranked in one pass. Ranks
    are then applied with an expression for low-cardinality columns, and `lookup_join` otherwise.
    """
    # Adding zero normalizes -0.0 to 0.0.
    ranked_df = rows.withColumns(
        {name: F.col(name).cast("double") + 0.0 for name in columns}
    )
    long_df = ranked_df.select(
        F.posexplode(F.array(*columns)).alias("position", "value")
    )
    distinct_df = (
        long_df.filter(F.isnotnull("value")).distinct().withColumn("n", F.lit(1))
    )
    value_ranks_df = truncate_lineage(
        running_totals(distinct_df, ["position"], [F.asc("value")], ["n"])
    )
    lowest_ranks = value_ranks_df.filter(
        F.col("n_so_far") <= _LOW_CARDINALITY_LIMIT + 1
    ).collect()
    for position, name in enumerate(columns):
        sorted_values = sorted(
            row.value for row in lowest_ranks if row.position == position
        )
        if len(sorted_values) <= _LOW_CARDINALITY_LIMIT:
            rank = F.array_position(
                F.lit(sorted_values).cast("array<double>"), F.col(name)
            )
        else:
            column_ranks_df = value_ranks_df.filter(F.col("position") == position)
            lookup_df = column_ranks_df.select(F.col("value").alias(name), "n_so_far")
            ranked_df = lookup_join(ranked_df, lookup_df, [name], "left")
            rank = F.col("n_so_far")
        ranked_df = ranked_df.withColumn(name, rank - 1).select(*rows.columns)
    return ranked_df


def running_totals(
    rows: DataFrame | Stored,
    by: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each `x` in `value_cols`, add its inclusive cumulative sum `x_so_far`, and `x_total`.

    Sums are computed per group. `order` must be unique within a group, so aggregate ties first;
    that also collapses a hot value into one row. Groups are split across partitions unless the
    table is small enough for a single task.
    """
    table = store(rows)
    if fits_one_task(table):
        return _window_running_totals(table.rows, by, order, value_cols)

    partitioned_df = table.rows.repartitionByRange(*by, *order)
    # A struct key makes null groups match in the join, and lets it reuse the window's shuffle.
    segment_key = F.struct(F.spark_partition_id().alias("_range"), *by)
    segmented_df = truncate_lineage(partitioned_df.withColumn("_piece", segment_key))
    subtotals_df = segmented_df.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    cumulative_df = _window_running_totals(
        subtotals_df.select("*", "_piece.*"), by, [F.asc("_range")], value_cols
    )
    offsets_df = cumulative_df.select(
        "_piece",
        *(
            (F.col(f"{name}_so_far") - F.col(name)).alias(f"_{name}_before")
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )
    segment_window = _cumulative_window(["_piece"], order)
    return segmented_df.join(offsets_df, "_piece").select(
        *table.rows.columns,
        *(
            (F.col(f"_{name}_before") + F.sum(name).over(segment_window)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def _window_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    running_window = _cumulative_window(by, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in value_cols),
    )


def _cumulative_window(by: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
