"""Test connected components against a brute-force reference implementation."""

import random

import pytest

from ledgerward.operators.components import (
    ConvergenceError,
    bipartite_components,
    connected_components,
)
from ledgerward.operators.ordering import TASK_ROWS_SETTING
from ledgerward.plans.sales.jobs import sales_name_city_components
from ledgerward.session import create_local_df
from ledgerward.sources.datasets import CARD_SALES, load
from tests.helpers import (
    assert_same_rows,
    reference_components,
    session_settings,
    to_tuples,
)


def make_edge_case_graph() -> list[tuple[int, int]]:
    """Build a graph with a shuffled chain, a hub, sparse random edges, a reversed duplicate and a self-loop."""
    rng = random.Random(4)
    chain = rng.sample(range(-300, 300), 600)
    hub_edges = [(2**62, spoke) for spoke in range(1000, 1400)]
    sparse_edges = [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    return [
        *zip(chain, chain[1:]),
        *hub_edges,
        *sparse_edges,
        (1000, 2**62),
        (1001, 1001),
    ]


@pytest.mark.parametrize("task_rows", [100, 10_000], ids=["contracted", "direct"])
def test_components_match_brute_force(spark, task_rows):
    edges = make_edge_case_graph()
    with session_settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        labels = connected_components(
            create_local_df(spark, edges, "src bigint, dst bigint")
        )
    expected = [
        (vertex, min(members))
        for vertex, members in reference_components(edges).items()
    ]
    assert_same_rows(labels.rows, expected)


def test_raises_when_not_converged_within_max_passes(spark, large_table_paths):
    with pytest.raises(ConvergenceError):
        connected_components(
            create_local_df(spark, make_edge_case_graph(), "src long, dst long"),
            max_passes=1,
        )


def test_bipartite_treats_equal_left_and_right_values_as_distinct_vertices(spark):
    edges_df = create_local_df(
        spark, [("a", "b", 5), ("b", "a", 3)], "l string, r string, id int"
    )
    expected = [("a", None, 5), (None, "b", 5), ("b", None, 3), (None, "a", 3)]
    assert_same_rows(bipartite_components(edges_df, "l", "r", "id"), expected)


def test_chain_across_partitions_forms_single_component(spark):
    edges_df = spark.range(7, 1007).selectExpr(
        "id div 2 AS l", "(id + 1) div 2 AS r", "id"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "300"}):
        components_df = bipartite_components(
            edges_df.repartition(8, "id"), "l", "r", "id"
        )
    assert to_tuples(components_df.groupBy("component").count()) == [(7, 1001)]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_name_city_components_match_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    edges = []
    for sale in load(spark, data_dir, CARD_SALES).orderBy("sale_id").collect():
        name, *location = (
            (text or "").strip(" ") for text in (sale.name, sale.country, sale.city)
        )
        if name and all(location):
            edges.append((name, tuple(location), sale.sale_id))
    components = reference_components(edge[:2] for edge in edges)
    summaries = {}
    for name, _, sale_id in edges:
        if id(components[name]) not in summaries:
            n_names = sum(isinstance(vertex, str) for vertex in components[name])
            summaries[id(components[name])] = (
                sale_id,
                n_names,
                len(components[name]) - n_names,
            )
    expected = [
        (name, *summaries[id(components[name])]) for name in {edge[0] for edge in edges}
    ]
    assert_same_rows(sales_name_city_components(spark, data_dir), expected)
