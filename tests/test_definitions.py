"""Test that every job with a SQL definition returns the same result as that query."""

import pytest

from ledgerward.definitions import list_sql_definitions, load_sql_definition
from tests.helpers import LARGE_TABLE_CONF, assert_matches_sql

# Jobs that choose an execution strategy based on the measured size of an intermediate table.
SIZE_DEPENDENT_JOBS = [
    "bank_clean",
    "bank_describe",
    "classifier_curve_areas",
    "eda_age_box_by_work",
    "eda_glucose_density",
    "eda_glucose_histogram",
    "eda_rank_correlation",
    "eda_stroke_age_summary",
    "patient_graph_build",
    "patient_graph_components",
    "patient_graph_triplets",
    "sales_farthest_customers",
    "sales_name_dictionary",
    "sales_sorted_export",
]

# Jobs that return a fixed set of rows, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "bank_correlation_matrix": 196,
    "bank_describe": 20,
    "classifier_curve_areas": 3,
    "classifier_metrics": 2,
    "eda_cohort_stroke_rates": 9,
    "eda_rank_correlation": 121,
    "eda_stroke_case_shares": 3,
    "patients_column_profile": 11,
    "stroke_by_life_stage": 5,
}


@pytest.mark.parametrize("name", list_sql_definitions())
@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_job_matches_definition(run, name):
    assert_matches_sql(run.table, load_sql_definition(name), run.source)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
@pytest.mark.parametrize(("data", "settings"), [("awkward_data", LARGE_TABLE_CONF)])
def test_large_table_strategies_match_definition(run, name, settings):
    assert_matches_sql(run.table, load_sql_definition(name), run.source)


@pytest.mark.parametrize("name", list_sql_definitions())
@pytest.mark.parametrize("data", ["empty_data"])
def test_job_accepts_empty_tables(run, name):
    assert run.table.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
