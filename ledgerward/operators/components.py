"""Connected components for graphs with high-degree vertices and long paths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.functions.rows import stack_rows
from ledgerward.operators.blocks import iter_blocks
from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import fits_one_task
from ledgerward.workspace import Stored, truncate_lineage, store

# On average each pass removes at least a quarter of the non-isolated vertices, so this limit is
# ample for any graph with 64-bit vertex ids.
MAX_PASSES = 200
_EDGES_PER_BLOCK = 1_000_000


class ConvergenceError(RuntimeError):
    """Raised when connected components does not converge within the maximum number of passes."""


def connected_components(edges_df: DataFrame, max_passes: int = MAX_PASSES) -> Stored:
    """Map each `vertex` to the minimum vertex id in its `component`, treating edges as undirected.

    `src` and `dst` must be integers. Isolated vertices are omitted because each is its own
    component; `with_component` fills those in.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each pass maps every vertex
    to the minimum-hash vertex among itself and its neighbours. The edge count never grows, a
    high-degree vertex costs only a partial aggregation, and a path of any length takes a logarithmic
    number of passes. Contraction stops once the remaining edges fit in a single task.
    """
    remaining_edges = store(_deduplicate_edges(edges_df))
    contractions = []
    while not fits_one_task(remaining_edges):
        if len(contractions) == max_passes:
            raise ConvergenceError(
                f"{remaining_edges.n_rows} edges are left after {max_passes} passes"
            )
        contractions.append(
            store(_min_hash_neighbours(remaining_edges.rows, seed=len(contractions)))
        )
        relabelled_df = with_component(
            remaining_edges.rows, contractions[-1], "src", "src"
        )
        remaining_edges = store(
            _deduplicate_edges(
                with_component(relabelled_df, contractions[-1], "dst", "dst")
            )
        )

    schema = "vertex bigint, component bigint"
    labels = store(
        remaining_edges.rows.coalesce(1).mapInArrow(_label_remaining_edges, schema)
    )
    for contraction in reversed(contractions):
        labels = store(with_component(contraction.rows, labels, "component"))
    return store(_relabel_by_min_vertex(labels.rows)) if contractions else labels


def bipartite_components(
    edges_df: DataFrame, left_col: str, right_col: str, edge_id_col: str
) -> DataFrame:
    """Find the components of a bipartite graph where each row is an edge from `left_col` to `right_col`.

    Vertex values can be of any primitive type but must not be null; `edge_id_col` must hold unique
    integers. Returns one row per vertex, with the opposite column null and the component's minimum
    edge id as `component`.

    Each block of edges is first reduced to local components within its partition, which needs no
    shuffle and leaves one row per block for a high-degree vertex. Local components that share a
    vertex are then merged. Vertex values are therefore shuffled once and never need numeric ids.
    """
    edges_df = edges_df.select(
        left_col, right_col, F.col(edge_id_col).cast("bigint").alias("src")
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    local_labels_df = edges_df.sortWithinPartitions("src").mapInArrow(
        _label_block_components, edges_df.schema.toNullable()
    )
    min_local_component = F.min("src").over(Window.partitionBy(left_col, right_col))
    component_edges_df = truncate_lineage(
        local_labels_df.withColumn("dst", min_local_component)
    )
    vertices_df = component_edges_df.filter(F.col("src") == F.col("dst"))
    labelled_df = with_component(
        vertices_df, connected_components(component_edges_df), "dst"
    )
    return truncate_lineage(labelled_df.select(left_col, right_col, "component"))


def with_component(
    df: DataFrame, labels: Stored, vertex_col: str, output_col: str = "component"
) -> DataFrame:
    """Set `output_col` to the component of `vertex_col`, defaulting to the vertex id if unlabelled."""
    keyed_df = df.withColumn("_vertex", F.col(vertex_col).cast("bigint"))
    joined_df = lookup_join(
        keyed_df, labels.renamed("_vertex", "_component"), ["_vertex"], "left"
    )
    return joined_df.withColumn(output_col, F.coalesce("_component", "_vertex")).drop(
        "_vertex", "_component"
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    src = F.col("src").cast("bigint")
    dst = F.col("dst").cast("bigint")
    endpoints = [F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")]
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the minimum-hash vertex among itself and its neighbours."""

    def hash_vertex(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    src, dst = F.col("src"), F.col("dst")
    min_endpoint = F.when(hash_vertex("src") < hash_vertex("dst"), src).otherwise(dst)
    candidates_df = edges_df.select(
        stack_rows(["vertex", "offer"], [(src, min_endpoint), (dst, min_endpoint)])
    )
    return candidates_df.groupBy("vertex").agg(
        F.min_by("offer", hash_vertex("offer")).alias("component")
    )


def _relabel_by_min_vertex(labels_df: DataFrame) -> DataFrame:
    min_vertex_df = labels_df.groupBy("component").agg(F.min("vertex").alias("_lowest"))
    joined_df = lookup_join(labels_df, min_vertex_df, ["component"])
    return joined_df.select("vertex", F.col("_lowest").alias("component"))


def _label_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["src"], batch["dst"]]) for batch in batches]
    if endpoints:
        vertices, vertex_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = _find_local_roots(*vertex_indices.reshape(2, -1), len(vertices))
        yield pa.record_batch(
            [vertices, vertices[roots]], names=["vertex", "component"]
        )


def _label_block_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block of edges, emit one row per vertex with the minimum edge id of its local component."""
    for block in iter_blocks(batches, _EDGES_PER_BLOCK):
        left, right = (
            column.combine_chunks().dictionary_encode() for column in block.columns[:2]
        )
        n_left = len(left.dictionary)
        n_right = len(right.dictionary)
        src = left.indices.to_numpy()
        dst = right.indices.to_numpy() + n_left
        roots = _find_local_roots(src, dst, n_left + n_right)
        min_edge_ids = np.full(len(roots), np.iinfo(np.int64).max)
        np.minimum.at(min_edge_ids, roots[src], block.column(2).to_numpy())
        left_values = pa.concat_arrays(
            [left.dictionary, pa.nulls(n_right, left.dictionary.type)]
        )
        right_values = pa.concat_arrays(
            [pa.nulls(n_left, right.dictionary.type), right.dictionary]
        )
        yield pa.record_batch(
            [left_values, right_values, min_edge_ids[roots]], names=block.column_names
        )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the minimum vertex in each vertex's component, using union-find with pointer jumping."""
    roots = np.arange(n_vertices)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
