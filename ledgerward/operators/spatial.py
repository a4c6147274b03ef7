"""Approximate farthest-pair search in a few linear passes, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.operators.joins import join_null_safe, lookup_join
from ledgerward.operators.ranking import top_one
from ledgerward.workspace import truncate_lineage, store

# Distances within this tolerance are treated as ties, so rounding error does not decide the result.
DISTANCE_TOLERANCE = 1e-9


def find_distant_pair(
    points_df: DataFrame, by: Sequence[str], id_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Find each group's point farthest from the centroid, and the point farthest from that one.

    `id_cols` uniquely identify a point within its group and break ties. They are returned with the
    suffixes `_1` and `_2`, followed by the Euclidean `distance` between the two points. A group
    with one point has nulls for the second. The result is not guaranteed to be the farthest pair.
    """
    points_df = truncate_lineage(points_df.select(*by, *id_cols, x, y))

    def find_farthest(candidates_df: DataFrame) -> DataFrame:
        distance = F.hypot(F.col(x) - F.col("_from_x"), F.col(y) - F.col("_from_y"))
        distances_df = candidates_df.withColumn("distance", distance)
        max_distance_df = distances_df.groupBy(*by).agg(
            F.max("distance").alias("_longest")
        )
        is_farthest = F.col("distance") >= F.col("_longest") - DISTANCE_TOLERANCE
        return top_one(
            lookup_join(distances_df, max_distance_df, by).filter(is_farthest),
            by,
            id_cols,
        )

    centroids_df = points_df.groupBy(*by).agg(
        F.avg(x).alias("_from_x"), F.avg(y).alias("_from_y")
    )
    first_points = store(
        find_farthest(lookup_join(points_df, centroids_df, by)).select(
            *by,
            F.struct(*id_cols).alias("_first"),
            F.col(x).alias("_from_x"),
            F.col(y).alias("_from_y"),
        )
    )
    remaining_df = lookup_join(points_df, first_points, by).filter(
        F.struct(*id_cols) != F.col("_first")
    )
    second_points_df = find_farthest(remaining_df).select(*by, *id_cols, "distance")
    return join_null_safe(first_points.rows, second_points_df, by, "left").select(
        *by,
        *(F.col("_first")[name].alias(f"{name}_1") for name in id_cols),
        *(F.col(name).alias(f"{name}_2") for name in id_cols),
        "distance",
    )
