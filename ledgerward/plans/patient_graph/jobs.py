"""Entry points for the patient graph. `source` is encoded patient data: CSV, table or directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerward.plans.patient_graph import analyses
from ledgerward.sources.datasets import ENCODED_PATIENTS, load
from ledgerward.sources.sinks import export_csv, write_table


def patient_graph_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign vertex IDs to patients and outcomes and return the edge list.

    If `output` is set, write the graph as the tables `graph_vertices` and `graph_edges`.
    """
    vertices, edge_list = _build_graph(spark, source)
    if output:
        write_table(vertices, f"{output}/graph_vertices")
        write_table(
            analyses.build_triplets(edge_list).select("src", "dst", "weight"),
            f"{output}/graph_edges",
        )
    return edge_list


def patient_graph_vertices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    vertex: int | None = None,
) -> DataFrame:
    """Map each vertex ID to its patient or outcome, optionally filtering to a single `vertex`."""
    vertices = analyses.build_vertices(load(spark, source, ENCODED_PATIENTS))
    result = vertices if vertex is None else vertices.filter(vertices.vertex == vertex)
    return export_csv(result, output, "patient_graph_vertices")


def patient_graph_triplets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every edge with the kind and key of its source and destination vertices."""
    _, edge_list = _build_graph(spark, source)
    return export_csv(
        analyses.build_triplets(edge_list), output, "patient_graph_triplets"
    )


def patient_graph_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label each patient and outcome with its connected component."""
    result = analyses.find_components(load(spark, source, ENCODED_PATIENTS))
    return export_csv(result, output, "patient_graph_components")


def patient_graph_component_sizes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count connected components by size and report graph-wide totals."""
    result = analyses.count_components_by_size(load(spark, source, ENCODED_PATIENTS))
    return export_csv(result, output, "patient_graph_component_sizes")


def patient_graph_cohort_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the edges in the subgraph of hypertensive patients under 60."""
    result = analyses.build_cohort_edges(load(spark, source, ENCODED_PATIENTS))
    return export_csv(result, output, "patient_graph_cohort_edges")


def patient_graph_cohort_degrees(
    spark: SparkSession, source: str, output: str | None = None, *, k: int = 5
) -> DataFrame:
    """List the top `k` outcomes by in-degree in the subgraph of hypertensive patients under 60."""
    result = analyses.compute_cohort_in_degrees(
        load(spark, source, ENCODED_PATIENTS), k
    )
    return export_csv(result, output, "patient_graph_cohort_degrees")


def _build_graph(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    examinations = load(spark, source, ENCODED_PATIENTS)
    vertices = analyses.build_vertices(examinations)
    return vertices, analyses.build_edge_list(examinations, vertices)
