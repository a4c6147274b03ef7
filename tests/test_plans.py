"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest

from ledgerward.cli import discover_jobs
from tests.helpers import get_physical_plan, session_settings

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, sample_data):
    """Yield a function that returns a job's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with session_settings(spark, settings):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_data))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("sales_csv_ingest", 0),
        ("sales_top_purchases", 0),
        ("split_train_test", 0),
        ("sample_stratified", 0),
        ("sales_latest_login", 1),
        ("sales_first_per_customer", 1),
        ("sales_approx_distinct", 1),
        ("bank_approx_quartiles", 1),
        ("eda_cohort_stroke_rates", 1),
        ("sales_top_city", 2),
        ("sales_top_country_by_day", 2),
        ("sales_multi_country_names", 2),
    ],
)
def test_scans_once_and_shuffles_only_partial_aggregates(plan_of, name, n_shuffles):
    plan = plan_of(name)
    shuffle_inputs = re.findall(r"\+- Exchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == n_shuffles
    assert all("Aggregate" in node for node in shuffle_inputs)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("sales_top_country_by_day")
    assert (
        "ReadSchema: struct<transaction_date:string,price:bigint,country:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(price)]" in plan
    assert "EqualTo(stroke,1)" in plan_of("eda_strokes_by_age")


@pytest.mark.parametrize(
    ("name", "expensive", "times"),
    [("sales_evening_revenue", "RLIKE", 1), ("stroke_low_risk_cases", "from_json", 2)],
)
def test_filters_do_not_duplicate_parsing_expressions(plan_of, name, expensive, times):
    assert plan_of(name).count(f"{expensive}(") == times


def test_crosstabs_share_one_scan(plan_of):
    assert plan_of("eda_gender_crosstabs").count("FileScan") == 1


def test_triplets_need_no_more_joins_than_edge_list(plan_of):
    assert plan_of("patient_graph_triplets").count("Join") <= plan_of(
        "patient_graph_build"
    ).count("Join")
