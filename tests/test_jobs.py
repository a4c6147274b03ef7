"""Test the inputs, parameters and exports of the batch job entry points.

The sales records and patient files are synthetic test data.
"""

import json
import logging
import re
import statistics
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerward.definitions import load_sql_definition
from ledgerward.plans.adhoc import jobs as adhoc
from ledgerward.plans.bank import jobs as bank
from ledgerward.plans.exploration import jobs as exploration
from ledgerward.plans.patient_graph import jobs as patient_graph
from ledgerward.plans.sales import jobs as sales
from ledgerward.plans.sales.purchases import TIME_COLUMNS, clean_sales
from ledgerward.plans.stroke import jobs as stroke
from ledgerward.plans.training_data import jobs as training_data
from ledgerward.sources import datasets
from ledgerward.sources.datasets import load
from ledgerward.sources.delimited import read_export
from ledgerward.sources.sinks import write_csv
from tests.helpers import (
    assert_same_rows,
    read_output_lines,
    get_physical_plan,
    run_sql,
    to_tuples,
    write_dataset,
)

SALES_CSV = """\
Transaction_date,Product,Price,Payment_Type,Name,City,State,Country,Created,Login,Latitude,Longitude
1/2/09 17:59,Quill,100,Visa,Ana,Saint-Denis,IDF,France,1/1/09 6:00,1/2/09 6:08,48.9,2.3
1/2/09 18:00,Quill,200,Visa,Ana,Saint-Denis  ,IDF,France,01/01/09 06:00,1/3/09 6:08,48.9,2.3
1/2/09 23:59,Quill,300,Amex,"Bo, Jr.",Lyon,IDF,France,1/1/09 7:00,1/4/09 6:08,45.7,4.8
1/3/09 9:00,Quill,"13,000",Diners,Cy,Graz,Styria,Austria,1/1/09 8:00,1/2/09 6:08,47.0,15.4
"""

KEY_VALUE_JOBS = [
    "bank_age_by_utilization",
    "bank_churn_peak_age",
    "bank_limit_by_age",
    "bank_top_card_by_gender",
    "bank_top_income_by_education",
    "bank_top_profile",
    "sales_cheapest_payment",
    "sales_count_by_hour",
    "sales_count_by_payment",
    "sales_country_most_cities",
    "sales_country_search",
    "sales_evening_revenue",
    "sales_farthest_customers",
    "sales_latest_login",
    "sales_mean_by_state_payment",
    "sales_mid_payments",
    "sales_multi_country_names",
    "sales_newest_account",
    "sales_repeat_customers",
    "sales_revenue_by_payment",
    "sales_top_city",
    "sales_top_country_by_day",
    "sales_top_payment_by_state",
    "stroke_age_by_work",
    "stroke_by_residence",
]
STUDY_COLUMNS = {
    "bank_full_report": "text_1 text_2 text_3 int_1 int_2 int_3 int_4",
    "sales_full_report": "text_1 text_2 text_3 text_4 text_5 int_1 int_2 float_1 time_1",
}
CONTROL_CHAR_ESCAPES = {"t": "\t", "n": "\n", "r": "\r"}
COLUMN_PREFIX_BY_TYPE = {"str": "text", "int": "int", "dou": "float", "tim": "time"}


@pytest.fixture
def sales_folder(tmp_path) -> str:
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "january.csv").write_text(SALES_CSV)
    return str(export_dir)


def read_key_values(folder, schema: pa.Schema) -> list[tuple]:
    """Parse the lines of a text export back into typed rows."""

    def parse_field(field: str, data_type: pa.DataType):
        text = re.sub(
            r"\\(.)", lambda match: CONTROL_CHAR_ESCAPES.get(match[1], match[1]), field
        )
        return None if field == r"\N" else pa.scalar(text).cast(data_type).as_py()

    rows = [
        re.findall(r"((?:\\.|[^\\,\t])*)[,\t]", f"{line},")
        for line in read_output_lines(folder)
    ]
    return [
        tuple(parse_field(*pair) for pair in zip(fields, schema.types, strict=True))
        for fields in rows
    ]


class TestSales:
    def test_jobs_read_csv_export(self, spark, sales_folder, tmp_path):
        sales.sales_top_city(spark, sales_folder, str(tmp_path))
        assert read_output_lines(tmp_path / "sales_top_city") == ["France\tLyon,300"]
        top_payments_df = sales.sales_top_payment_by_state(spark, sales_folder)
        assert_same_rows(top_payments_df, [("IDF", "Visa", 300), ("IDF", "Amex", 300)])
        assert [
            row.n for row in sales.sales_repeat_customers(spark, sales_folder).collect()
        ] == [2]
        first_sales_df = sales.sales_first_per_customer(spark, sales_folder).select(
            "name", "price"
        )
        assert_same_rows(first_sales_df, [("Ana", 100), ("Bo, Jr.", 300), ("Cy", None)])

    def test_clean_sales_handles_all_columns_and_is_idempotent(
        self, spark, sales_folder
    ):
        columns = datasets.CARD_SALES.columns
        cleaned_df = clean_sales(
            load(spark, sales_folder, datasets.CARD_SALES), *columns
        )
        assert [
            name for name, dtype in cleaned_df.dtypes if dtype == "timestamp_ntz"
        ] == list(TIME_COLUMNS)
        assert_same_rows(clean_sales(cleaned_df, *columns), cleaned_df)

    def test_jobs_apply_filter_parameters(self, spark, sales_folder):
        assert sales.sales_evening_revenue(spark, sales_folder).first().revenue == 500
        assert (
            sales.sales_evening_revenue(spark, sales_folder, from_hour=19)
            .first()
            .revenue
            == 300
        )
        matches_df = sales.sales_country_search(
            spark, sales_folder, needles=[" RAN", "%"]
        )
        assert to_tuples(matches_df) == [(" RAN", "France", 600)]

    def test_ingest_quarantines_invalid_rows_and_feeds_downstream_jobs(
        self, spark, sales_folder, tmp_path
    ):
        assert sales.sales_csv_ingest(spark, sales_folder, str(tmp_path)).count() == 4
        output_dir = f"{tmp_path}/sales_csv_ingest"
        rejected_df = spark.read.parquet(f"{output_dir}/status=rejected").select(
            "file_name", "line", "problem"
        )
        assert to_tuples(rejected_df) == [
            ("january.csv", SALES_CSV.splitlines()[-1], "price")
        ]
        hourly_counts_df = sales.sales_count_by_hour(
            spark, f"{output_dir}/status=accepted"
        )
        assert_same_rows(hourly_counts_df, [(17, 1), (18, 1), (23, 1)])

    def test_sorted_export_is_ordered_and_overwrites_output(
        self, spark, awkward_data, tmp_path
    ):
        output_dir = tmp_path / "sales_sorted_export"
        for single_file in (False, True):
            sales.sales_sorted_export(
                spark, awkward_data, str(tmp_path), single_file=single_file
            )
            row_indices = [line.split(",")[1] for line in read_output_lines(output_dir)]
            assert [
                int(index) for index in row_indices if index != "row_index"
            ] == list(range(900))
            assert row_indices.count("row_index") == (1 if single_file else 8)

    @pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
    def test_approx_distinct_counts_are_within_tolerance(self, request, spark, data):
        data_dir = request.getfixturevalue(data)
        select_list = "country, count(*), count(DISTINCT city), count(DISTINCT name)"
        exact = run_sql(
            f"SELECT {select_list} FROM ({load_sql_definition('_sales')}) GROUP BY 1",
            data_dir,
        )
        estimates = {
            row[0]: row
            for row in to_tuples(sales.sales_approx_distinct(spark, data_dir))
        }
        assert len(estimates) == exact.num_rows
        for row in to_tuples(exact):
            assert estimates[row[0]][1] == row[1]
            assert estimates[row[0]][2:] == pytest.approx(row[2:], rel=0.03)


class TestBank:
    def test_full_report_computes_row_index_once_for_both_exports(
        self, spark, awkward_data, tmp_path, monkeypatch
    ):
        row_index_spy = Mock(wraps=bank.preparation.with_row_index)
        monkeypatch.setattr(bank.preparation, "with_row_index", row_index_spy)
        bank.bank_full_report(spark, awkward_data, str(tmp_path))
        assert row_index_spy.call_count == 1
        for job in (bank.bank_clean, bank.bank_encode):
            expected_df = job(spark, awkward_data)
            output_dir = tmp_path / "bank_full_report" / job.__name__
            assert read_output_lines(output_dir)[0] == ",".join(expected_df.columns)
            assert_same_rows(
                read_export(spark, str(output_dir), expected_df.schema), expected_df
            )

    def test_full_report_queries_share_cached_input(
        self, spark, awkward_data, tmp_path, monkeypatch
    ):
        original_deliver = bank.deliver_key_values
        plans = []
        views_before = spark.catalog.listTables()

        def capture_plan(result_df, *args):
            plans.append(get_physical_plan(result_df))
            return original_deliver(result_df, *args)

        monkeypatch.setattr(bank, "deliver_key_values", capture_plan)
        report_df = bank.bank_full_report(spark, awkward_data, str(tmp_path))
        assert len(plans) == 6 and all("InMemoryTableScan" in plan for plan in plans)
        assert (
            "FileScan" not in get_physical_plan(report_df)
            and spark.catalog.listTables() == views_before
        )

    def test_jobs_read_cleaned_export(self, spark, sample_data, tmp_path):
        bank.bank_clean(spark, sample_data, str(tmp_path))
        from_export_df = bank.bank_limit_by_age(
            spark, f"{tmp_path}/bank_clean", widths=[7]
        )
        assert_same_rows(
            from_export_df, bank.bank_limit_by_age(spark, sample_data, widths=[7])
        )
        assert {row.age_hi - row.age_lo for row in from_export_df.collect()} == {6}

    @pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
    def test_approx_quartiles_are_within_rank_error(self, request, spark, data):
        data_dir = request.getfixturevalue(data)
        customers_pdf = (
            load(spark, data_dir, datasets.BANK_CUSTOMERS).fillna("none").toPandas()
        )
        estimates = bank.bank_approx_quartiles(spark, data_dir).fillna("none").collect()
        assert len(estimates) == 14 * customers_pdf.attrition_flag.nunique()
        for flag, column, n, *quartiles in estimates:
            values = customers_pdf[customers_pdf.attrition_flag == flag][column]
            values = values[values.abs() < float("inf")]
            assert n == len(values)
            for probability, estimate in zip([0.25, 0.5, 0.75], quartiles if n else []):
                assert (values == estimate).any()
                assert (values < estimate).sum() <= (probability + 0.001) * n + 1
                assert (values <= estimate).sum() >= (probability - 0.001) * n - 1


class TestPatients:

    def test_demographics_and_health_csvs_give_same_result(
        self, spark, awkward_data, tmp_path
    ):
        demographics_dir = f"{tmp_path}/people"
        health_dir = f"{tmp_path}/health"
        write_csv(
            load(spark, awkward_data, datasets.PATIENT_DEMOGRAPHICS), demographics_dir
        )
        write_csv(load(spark, awkward_data, datasets.PATIENT_HEALTH), health_dir)
        from_csv_df = stroke.stroke_by_marriage(
            spark, demographics_dir, health=health_dir
        )
        assert_same_rows(from_csv_df, stroke.stroke_by_marriage(spark, awkward_data))

    @pytest.mark.parametrize(
        ("job", "order"),
        [
            (stroke.stroke_low_risk_cases, lambda row: -row.n),
            (
                stroke.stroke_age_by_area,
                lambda row: (row.area, row.stroke is None, row.stroke or 0),
            ),
            (
                patient_graph.patient_graph_component_sizes,
                lambda row: row.component_size,
            ),
        ],
    )
    def test_reports_are_sorted(self, spark, awkward_data, job, order):
        rows = job(spark, awkward_data).collect()
        assert rows == sorted(rows, key=order)


def test_eda_full_report_covers_all_twenty_questions(spark, awkward_data, tmp_path):
    contents = exploration.eda_full_report(spark, awkward_data, str(tmp_path)).collect()
    output_dir = tmp_path / "eda_full_report"
    row_counts = {row.table_name: row.n_rows for row in contents}
    assert {row.question_no for row in contents} == {None, *range(1, 21)}
    assert {path.name for path in output_dir.iterdir()} == {"contents", *row_counts}
    assert min(row_counts.values()) > 0 and row_counts["rank_correlation"] == 121
    rates_df = exploration.eda_cohort_stroke_rates(spark, awkward_data)
    assert_same_rows(
        read_export(spark, f"{output_dir}/cohort_stroke_rates", rates_df.schema),
        rates_df,
    )


def test_graph_build_writes_edge_and_vertex_tables(spark, awkward_data, tmp_path):
    graph_df = patient_graph.patient_graph_build(spark, awkward_data, str(tmp_path))
    edges_df = graph_df.where("weight > 0").select("src", "dst", "weight")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/graph_edges"), edges_df)
    vertices = sorted(to_tuples(spark.read.parquet(f"{tmp_path}/graph_vertices")))
    assert to_tuples(
        patient_graph.patient_graph_vertices(spark, awkward_data, vertex=5)
    ) == [vertices[5]]


def test_split_writes_every_row_once_with_all_columns(spark, sample_data, tmp_path):
    result_df = training_data.split_train_test(spark, sample_data, str(tmp_path))
    written_df = spark.read.parquet(f"{tmp_path}/split_train_test")
    assert_same_rows(
        written_df.drop("side"), load(spark, sample_data, datasets.ENCODED_PATIENTS)
    )
    assert_same_rows(written_df.select(*result_df.columns), result_df)
    assert written_df.where(
        "side = 'test'"
    ).count() / written_df.count() == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize("by_content", [False, True])
def test_duplicate_rows_are_split_and_sampled_independently(
    spark, tmp_path, by_content
):
    for part in range(2):
        data_dir = write_dataset(
            tmp_path, datasets.ENCODED_PATIENTS, [{"id": 1, "stroke": 1}] * 5000, part
        )
    split_df = training_data.split_train_test(spark, data_dir, by_content=by_content)
    assert split_df.where("side = 'test'").count() == pytest.approx(2000, abs=150)
    sample_df = training_data.sample_stratified(spark, data_dir, by_content=by_content)
    assert sample_df.count() == pytest.approx(5000, abs=200)


def test_stratified_sample_takes_half_of_each_class(spark, sample_data):
    totals = dict(
        load(spark, sample_data, datasets.ENCODED_PATIENTS)
        .groupBy("stroke")
        .count()
        .collect()
    )
    sampled = dict(
        training_data.sample_stratified(spark, sample_data)
        .groupBy("stroke")
        .count()
        .collect()
    )
    assert sampled == {
        k: pytest.approx(totals[k] / 2, abs=2 * totals[k] ** 0.5) for k in (0, 1)
    }


def test_feature_assembly_quarantines_invalid_rows_and_logs_count(
    spark, awkward_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "ledgerward"):
        n_invalid = (
            900
            - training_data.features_assemble(
                spark, awkward_data, str(tmp_path)
            ).count()
        )
    assert spark.read.parquet(f"{tmp_path}/features_invalid_rows").count() == n_invalid
    assert f"{n_invalid} rows" in caplog.text


def test_adhoc_sql_runs_on_csv_with_unknown_schema(spark, sales_folder):
    statements = {
        "north": "SELECT * FROM bought WHERE Latitude > 46",
        "names": "SELECT DISTINCT Name FROM north ORDER BY Name",
    }
    names_df = adhoc.sql_over_named_tables(
        spark, sales_folder, tables={"bought": "january.csv"}, statements=statements
    )
    assert to_tuples(names_df) == [("Ana",), ("Cy",)]


@pytest.mark.parametrize(
    ("as_text", "kind", "stored_as"),
    [(False, "decimal", "double"), (True, "text", "string")],
)
def test_csv_types_are_reported_and_applied(
    spark, sales_folder, tmp_path, as_text, kind, stored_as
):
    report_df = adhoc.csv_column_types(
        spark, sales_folder, str(tmp_path), as_text=as_text
    )
    column_types = dict(report_df.select("column_name", "kind").collect())
    assert (column_types["Price"], column_types["Latitude"]) == ("text", kind)
    assert (
        dict(spark.read.parquet(f"{tmp_path}/csv_rows").dtypes)["Latitude"] == stored_as
    )
