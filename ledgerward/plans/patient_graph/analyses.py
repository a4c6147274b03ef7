"""Construction and analysis of the bipartite graph of patients and outcomes.

Every patient is a vertex. An examination links its patient to its outcome if the outcome and the
smoking status are known. Edges are heavily skewed by outcome, so they are only ever shuffled by
patient. Outcome-level operations use partial aggregation and `lookup_join`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.functions.rows import stack_rows
from ledgerward.operators.components import connected_components, with_component
from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import with_row_index
from ledgerward.plans.patients.codebooks import MODEL_CODES
from ledgerward.workspace import truncate_lineage

PATIENT = "patient"
OUTCOME = "outcome"
COHORT_AGE_LIMIT = 60


def smoking_is_known() -> Column:
    """Return a predicate for known smoking status, which an examination needs to form an edge."""
    return F.col("smoking_status") != MODEL_CODES["smoking_status"]["Unknown"]


def is_young_hypertensive() -> Column:
    """Return the cohort predicate: hypertensive and younger than `COHORT_AGE_LIMIT`."""
    return (F.col("hypertension") == 1) & (F.col("age") < COHORT_AGE_LIMIT)


def build_vertices(examinations: DataFrame) -> DataFrame:
    """Build the vertex table with columns `vertex`, `kind` and `vertex_key`.

    Vertex IDs start at 0 and are assigned to patients in `id` order, then to outcomes.
    """
    endpoints = [(PATIENT, F.col("id")), (OUTCOME, _linked_outcome().cast("bigint"))]
    vertex_keys = examinations.select(stack_rows(["kind", "vertex_key"], endpoints))
    distinct_keys = vertex_keys.filter(F.isnotnull("vertex_key")).distinct()
    return with_row_index(
        distinct_keys, [F.col("kind") == OUTCOME, "vertex_key"], "vertex"
    )


def build_edge_list(examinations: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build the edge list with endpoint keys and vertex IDs, weighted by examination count.

    An isolated patient gets one row with weight 0, so that every patient appears in the result.
    """

    def select_vertex_ids(kind: str, join_key: Column, id_alias: str) -> DataFrame:
        return vertices.filter(F.col("kind") == kind).select(
            join_key, F.col("vertex").alias(id_alias)
        )

    patients = select_vertex_ids(
        PATIENT, F.col("vertex_key").alias("patient_id"), "src"
    )
    outcomes = select_vertex_ids(
        OUTCOME, F.col("vertex_key").try_cast("int").alias("stroke"), "dst"
    )
    edges = lookup_join(_build_weighted_edges(examinations), outcomes, ["stroke"])
    edge_list = patients.join(edges, "patient_id", "left").fillna(0, "weight")
    return edge_list.select("patient_id", "stroke", "weight", "src", "dst")


def build_triplets(edge_list: DataFrame) -> DataFrame:
    """Convert `build_edge_list` output to triplets with the kind and key of both endpoints."""
    return edge_list.filter(F.isnotnull("dst")).select(
        "src",
        "dst",
        "weight",
        F.lit(PATIENT).alias("src_kind"),
        F.col("patient_id").alias("src_vertex_key"),
        F.lit(OUTCOME).alias("dst_kind"),
        F.col("stroke").cast("bigint").alias("dst_vertex_key"),
    )


def find_components(examinations: DataFrame) -> DataFrame:
    """Label each vertex with its `component` (the lowest patient ID in it) and `component_size`."""
    vertices = _assign_clusters(examinations)
    labelled = lookup_join(vertices, _summarize_clusters(vertices), ["cluster"], "left")
    return labelled.select(
        "kind",
        "vertex_key",
        F.coalesce("component", "vertex_key").alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def count_components_by_size(examinations: DataFrame) -> DataFrame:
    """Count connected components by size, smallest first, and add graph-wide totals."""
    cluster_stats = (
        _assign_clusters(examinations)
        .groupBy("cluster")
        .agg(F.count("*").alias("n_vertices"), F.sum("n_edges").alias("n_edges"))
    )
    component_size = F.when(F.isnull("cluster"), 1).otherwise(F.col("n_vertices"))
    n_components = F.when(F.isnull("cluster"), F.col("n_vertices")).otherwise(1)
    size_counts = cluster_stats.groupBy(component_size.alias("component_size")).agg(
        F.sum(n_components).alias("n_components"),
        F.sum("n_vertices").alias("n_vertices"),
        F.sum("n_edges").alias("n_edges"),
    )
    # An unpartitioned window is safe: distinct sizes sum to at most the vertex count, so are few.
    totals = [
        F.sum(f"n_{name}").over(Window.partitionBy()).alias(f"total_{name}")
        for name in ("vertices", "edges", "components")
    ]
    return size_counts.select("component_size", "n_components", *totals).orderBy(
        "component_size"
    )


def build_cohort_edges(examinations: DataFrame) -> DataFrame:
    """Return the weighted edges of the subgraph induced by the cohort's patients and all outcomes.

    A patient is in the cohort if any of their examinations qualifies, even one that forms no edge.
    """
    cohort_ids = examinations.filter(is_young_hypertensive()).select(
        F.col("id").alias("patient_id")
    )
    return _build_weighted_edges(examinations).join(
        cohort_ids.distinct(), "patient_id", "left_semi"
    )


def compute_cohort_in_degrees(examinations: DataFrame, k: int) -> DataFrame:
    """Return the top `k` outcomes by in-degree in the cohort subgraph."""
    degrees = (
        build_cohort_edges(examinations)
        .groupBy("stroke")
        .agg(F.count("*").alias("in_degree"))
    )
    return degrees.orderBy(F.desc("in_degree"), "stroke").limit(k)


def _linked_outcome() -> Column:
    return F.when(smoking_is_known(), F.col("stroke"))


def _build_weighted_edges(examinations: DataFrame) -> DataFrame:
    eligible_examinations = examinations.filter(
        smoking_is_known() & F.isnotnull("stroke")
    )
    grouped_by_edge = eligible_examinations.groupBy(
        F.col("id").alias("patient_id"), "stroke"
    )
    return grouped_by_edge.agg(F.count("*").alias("weight"))


def _assign_clusters(examinations: DataFrame) -> DataFrame:
    """Return each vertex with its out-degree (`n_edges`) and `cluster` (null if isolated).

    Two outcomes are connected when they share a patient, and a patient belongs to the same
    component as any of their outcomes. Connected components therefore only needs to run on the
    small outcome-to-outcome graph.
    """
    patient_window = Window.partitionBy("id")
    edges = examinations.select("id", _linked_outcome().alias("outcome")).distinct()
    edges = truncate_lineage(
        edges.withColumns(
            {
                "anchor": F.min("outcome").over(patient_window),
                "n_edges": F.count("outcome").over(patient_window),
            }
        )
    )
    outcome_edges = edges.select(
        F.col("anchor").alias("src"), F.col("outcome").alias("dst")
    )
    patients = edges.filter(F.col("outcome").eqNullSafe(F.col("anchor"))).select(
        F.lit(PATIENT).alias("kind"),
        F.col("id").alias("vertex_key"),
        "anchor",
        "n_edges",
    )
    outcomes = edges.select("outcome").dropna().distinct()
    vertices = patients.union(
        outcomes.select(F.lit(OUTCOME), "outcome", "outcome", F.lit(0))
    )
    return with_component(
        vertices, connected_components(outcome_edges), "anchor", "cluster"
    )


def _summarize_clusters(vertices: DataFrame) -> DataFrame:
    patient_id = F.when(F.col("kind") == PATIENT, F.col("vertex_key"))
    return (
        vertices.filter(F.isnotnull("cluster"))
        .groupBy("cluster")
        .agg(F.min(patient_id).alias("component"), F.count("*").alias("component_size"))
    )
