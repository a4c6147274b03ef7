import inspect

import pytest

from ledgerward.cli import discover_jobs, build_parser, main
from tests.helpers import read_output_lines


def test_jobs_have_standard_signature():
    for job in discover_jobs().values():
        parameters = list(inspect.signature(job).parameters.values())
        assert [parameter.name for parameter in parameters[:3]] == [
            "spark",
            "source",
            "output",
        ]
        assert all(
            parameter.kind is parameter.KEYWORD_ONLY for parameter in parameters[3:]
        )


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        ("bank_limit_by_age in --widths 3 4", "widths", [3, 4]),
        ("sample_stratified in --fractions 0=0.1 1=1", "fractions", {0: 0.1, 1: 1.0}),
        ("sql_over_named_tables in --statements a=x=1", "statements", {"a": "x=1"}),
        ("features_one_hot in --no-interaction", "interaction", False),
        ("patient_graph_vertices in --vertex 7", "vertex", 7),
        ("stream_score_patients in --second-feed other", "second_feed", "other"),
    ],
)
def test_options_are_parsed_to_parameter_types(arguments, name, value):
    assert getattr(build_parser().parse_args(arguments.split()), name) == value


@pytest.mark.parametrize(
    "arguments", ["no_such_job in", "sample_stratified in --fractions 0.5"]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert "usage:" in capsys.readouterr().err


def test_job_prints_or_writes_result(spark, sample_data, tmp_path, capsys):
    main(["sales_top_purchases", sample_data, "--k", "3"])
    assert "sale_id" in capsys.readouterr().out
    main(["sales_top_purchases", sample_data, "--k", "3", "--output", str(tmp_path)])
    assert capsys.readouterr().out == ""
    assert len(read_output_lines(tmp_path / "sales_top_purchases")) == 4
    with pytest.raises(SystemExit, match="choose another --output"):
        main(["sales_top_purchases", sample_data, "--output", str(tmp_path)])
