"""Tests for readers and writers. The malformed files and database credentials are synthetic."""

import json
import math
import uuid

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from ledgerward.session import create_local_df
from ledgerward.sources import sinks
from ledgerward.sources.datasets import CARD_SALES, PATIENT_HEALTH, load
from ledgerward.sources.delimited import (
    MULTILINE_CONF_KEY,
    infer_column_types,
    read_csv,
    read_export,
    read_lines,
)
from ledgerward.sources.json_documents import (
    find_malformed_documents,
    parse_documents,
    read_documents,
)
from ledgerward.sources.named_sql import run_statements
from tests.helpers import (
    assert_same_rows,
    read_output_lines,
    session_settings,
    to_tuples,
)

JSON_TYPES = {"n": "int", "x": "double", "t": "string"}


class TestCsv:
    def test_export_round_trip_preserves_values(self, spark, tmp_path):
        texts = [
            "",
            None,
            " x ",
            "a,b",
            'q"q',
            "\\",
            "a\nb",
            "a\r\nb",
            "#c",
            "\U00020bb7",
        ]
        numbers = [
            0.1,
            None,
            math.nan,
            math.inf,
            -math.inf,
            1e-300,
            1e22,
            -0.0,
            5.0,
            1 / 3,
        ]
        df = create_local_df(spark, zip(texts, numbers), "text string, number double")
        sinks.write_csv(df, f"{tmp_path}/out", single_file=True)
        assert len(list(tmp_path.glob("out/*.csv"))) == 1
        assert_same_rows(read_export(spark, f"{tmp_path}/out", df.schema), df)

    def test_existing_output_is_replaced_only_in_overwrite_mode(self, spark, tmp_path):
        path = f"{tmp_path}/out"
        sinks.write_csv(spark.range(1), path)
        with pytest.raises(AnalysisException, match="already exists"):
            sinks.write_csv(spark.range(2), path)
        sinks.write_csv(spark.range(2), path, mode="append")
        assert read_export(spark, path, "id long").count() == 3
        sinks.write_csv(spark.range(2), path, mode="overwrite")
        assert read_export(spark, path, "id long").count() == 2

    def test_infers_column_types_from_all_values(self, spark, tmp_path):
        (tmp_path / "mixed.csv").write_text(
            "whole,too.long,mixed,date,word,absent\n"
            '-9223372036854775808,9223372036854775808,1,2023-01-01,NaN,""\n'
            'N/A,1,2.5e3,2023-01-02,"two\nlines",\n'
        )
        raw_df = read_csv(spark, str(tmp_path), infer=False, null_text="N/A")
        assert {dtype for _, dtype in raw_df.dtypes} == {"string"}
        assert to_tuples(infer_column_types(raw_df).orderBy("ordinal")) == [
            ("whole", 0, "integer", 1, 1),
            ("too.long", 1, "decimal", 0, 2),
            ("mixed", 2, "decimal", 0, 2),
            ("date", 3, "text", 0, 2),
            ("word", 4, "text", 0, 2),
            ("absent", 5, "text", 2, 0),
        ]
        typed_df = read_csv(spark, str(tmp_path), null_text="N/A")
        assert typed_df.columns == raw_df.columns
        assert to_tuples(typed_df)[1] == (
            None,
            1.0,
            2500.0,
            "2023-01-02",
            "two\nlines",
            None,
        )

    def test_key_value_lines_are_sorted_and_have_one_tab(self, spark, tmp_path):
        records = [(10, "a,b", 1.5), (9, "tab\tand\nbreak", None), (9, None, 2.0)]
        df = create_local_df(spark, records, "day int, text string, x double")
        sinks.write_key_values(df, f"{tmp_path}/out", ["day", "text"])
        expected = ["9,\\N\t2.0", "9,tab\\tand\\nbreak\t\\N", "10,a\\,b\t1.5"]
        assert read_output_lines(tmp_path / "out") == expected


def test_load_returns_same_rows_for_all_source_types(spark, tmp_path):
    header = "ID,Hypertension,heart_disease,glucose,bmi,smoking,stroke\n"
    csv_file = tmp_path / "patient_health.csv"
    csv_file.write_text(f'9007199254740993,1.0,0,90.5,N/A,"a,b",1\n{header}2,,1,,,,\n')
    expected = [
        (9007199254740993, 1, 0, 90.5, None, "a,b", 1),
        (2, None, 1, *[None] * 4),
    ]
    df = create_local_df(spark, expected, PATIENT_HEALTH.schema)
    df.write.parquet(f"{tmp_path}/stored")
    df.createOrReplaceTempView("health_view")
    for source in (csv_file, tmp_path, tmp_path / "stored", "table:health_view"):
        assert_same_rows(load(spark, str(source), PATIENT_HEALTH), expected)


class TestCsvRecords:
    GOOD = "1,0,0,90.5,20.0,smokes,1\n"

    @pytest.mark.parametrize("place", [0, 150, 299], ids=["top", "middle", "bottom"])
    @pytest.mark.parametrize(
        ("line", "fault"),
        [
            ("1,0,0,13,000,20.0,smokes,1\n", "8 fields instead of 7"),
            ("id,gender,age\n", "3 fields instead of 7"),
            ('1,0,0,90.5,20.0,smokes,"1\n', "an unclosed quote"),
        ],
    )
    def test_malformed_record_raises_at_any_position(
        self, spark, tmp_path, place, line, fault
    ):
        (tmp_path / "health.csv").write_text(
            self.GOOD * place + line + self.GOOD * (300 - place)
        )
        with pytest.raises(
            SparkRuntimeException, match=f"health.csv has a record with {fault}"
        ):
            load(spark, str(tmp_path), PATIENT_HEALTH).select("id").count()

    def test_filter_does_not_hide_malformed_record(self, spark, tmp_path):
        (tmp_path / "health.csv").write_text(f"{self.GOOD}1,0,0,13,000,20.0,smokes,1\n")
        with pytest.raises(SparkRuntimeException, match="8 fields"):
            load(spark, str(tmp_path), PATIENT_HEALTH).filter(
                "smoking_status = 'smokes'"
            ).count()

    def test_blank_lines_are_skipped(self, spark, tmp_path):
        (tmp_path / "health.csv").write_text(f"\n{self.GOOD}\n  \n{self.GOOD}\n")
        assert load(spark, str(tmp_path), PATIENT_HEALTH).count() == 2

    def test_embedded_newlines_load_unless_multiline_is_disabled(self, spark, tmp_path):
        texts = ["a\nb", "a\r\nb", "\n", "", None, ' "x", ']
        rows = [
            (patient_id, 0, 0, 1.5, None, text, 1)
            for patient_id, text in enumerate(texts)
        ]
        sinks.write_csv(
            create_local_df(spark, rows, PATIENT_HEALTH.schema), f"{tmp_path}/out"
        )
        assert_same_rows(load(spark, f"{tmp_path}/out", PATIENT_HEALTH), rows)
        with session_settings(spark, {MULTILINE_CONF_KEY: "false"}):
            with pytest.raises(SparkRuntimeException, match="fields instead of 7"):
                load(spark, f"{tmp_path}/out", PATIENT_HEALTH).count()

    @pytest.mark.parametrize("line_breaks", ["true", "false"])
    def test_records_are_numbered_in_file_name_order_regardless_of_size(
        self, spark, tmp_path, line_breaks
    ):
        lines = [
            f"1/2/09 6:17,Quill,{price},Visa,Ana,Lyon,IDF,France,,,1.0,2.0"
            for price in range(400)
        ]
        for name, file_lines in {
            "01": lines[:2],
            "02": lines[2:350],
            "03": lines[350:],
        }.items():
            (tmp_path / f"{name}.csv").write_text("\n".join(file_lines))
        settings = {
            MULTILINE_CONF_KEY: line_breaks,
            "spark.sql.files.maxPartitionBytes": "4k",
        }
        with session_settings(spark, settings):
            sales_df = load(spark, str(tmp_path), CARD_SALES).select("sale_id", "price")
            assert_same_rows(sales_df, list(enumerate(range(400))))
            assert_same_rows(
                read_lines(spark, str(tmp_path)).drop("file_name"),
                list(enumerate(lines)),
            )


class TestJson:
    @staticmethod
    def documents(spark, bodies):
        return create_local_df(spark, enumerate(bodies), "file int, body string")

    def test_mismatched_json_types_parse_as_null(self, spark):
        cases = {
            '{"n": -5, "x": 2, "t": " 5 "}': (-5, 2.0, " 5 "),
            '{"n": "5", "x": "NaN", "t": 5}': (None, None, None),
            '{"n": 5.0, "x": 1e2, "t": ""}': (None, 100.0, ""),
            '{"n": 2147483648, "x": true, "t": ["a"]}': (None, None, None),
            '{"N": 1, " n": 1, "x": {"k": 1, "k": 2}, "t": "kept"}': (
                None,
                None,
                "kept",
            ),
        }
        parsed_df = parse_documents(
            self.documents(spark, [f"[{','.join(cases)}]"]), JSON_TYPES
        )
        assert to_tuples(parsed_df) == [
            (0, index, False, *row) for index, row in enumerate(cases.values())
        ]

    def test_preserves_escaped_characters(self, spark):
        texts = ['a" b', "back\\", '\\" ', "\\u0022", "line\nbreak", "\U00020bb7"]
        body = json.dumps([{"t": text} for text in texts])
        parsed_df = parse_documents(self.documents(spark, [body]), JSON_TYPES)
        assert [row.t for row in parsed_df.collect()] == texts

    def test_malformed_document_yields_one_flagged_row(self, spark):
        malformed = [
            "",
            " ",
            "7",
            '[{"n":1},{"n"',
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
            "{},{}",
            "[{}]]}",
        ]
        malformed += [
            "[{},null]",
            "[{},1]",
            "[[{}]]",
            "{'n':1}",
            '{"x":NaN}',
            "[{},]",
            "{}],[{}",
        ]
        documents_df = self.documents(spark, [*malformed, "[]"])
        expected = [
            (file_id, 0, True, None, None, None) for file_id in range(len(malformed))
        ]
        assert to_tuples(parse_documents(documents_df, JSON_TYPES)) == expected
        assert to_tuples(find_malformed_documents(documents_df)) == list(
            enumerate(malformed)
        )

    def test_reads_all_files_including_empty_ones(self, spark, tmp_path):
        (tmp_path / "with space \u00e9.json").write_text("[\n]")
        (tmp_path / "empty.json").write_text("")
        assert_same_rows(
            read_documents(spark, str(tmp_path)).select("body"), [("",), ("[\n]",)]
        )


class TestNamedSql:
    def test_chains_statements_without_modifying_temp_views(self, spark):
        spark.range(100).createOrReplaceTempView("numbers")
        statements = {
            "odd": "WITH n AS (SELECT * FROM numbers) SELECT id FROM n WHERE id % 2 = 1 -- note",
            "shown": "SELECT id, '{x}' AS braces FROM odd ORDER BY id DESC;",
        }
        results = run_statements(spark, statements, {"numbers": spark.range(5)})
        assert results["odd"].count() == 2
        assert to_tuples(results["shown"]) == [(3, "{x}"), (1, "{x}")]
        assert spark.table("numbers").count() == 100
        assert not spark.catalog.tableExists("odd")

    def test_rejects_invalid_statement_name(self, spark):
        with pytest.raises(ValueError, match="valid name"):
            run_statements(spark, {"a` b": "SELECT 1"}, {"numbers": spark.range(1)})
