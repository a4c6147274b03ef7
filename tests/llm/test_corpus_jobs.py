"""Tests for the corpus jobs and pipeline on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerward.cli import discover_jobs, build_parser
from ledgerward.llm import definitions, jobs
from ledgerward.llm.tables import materialize, read_table
from ledgerward.session import create_local_df
from tests.helpers import assert_matches_sql, roc_area, run_sql
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

JOBS = discover_jobs([jobs])


def run_jobs_concurrently(spark, source: str, output: str | None) -> dict:
    calls = {name: (job, spark, source, output) for name, job in JOBS.items()}
    calls = {"pipeline": (corpus_pipeline.run, spark, source), **calls}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job, *args: job(*args).toArrow(), *calls[name])
            for name in calls
        }


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("corpus")


@pytest.fixture(scope="module")
def on_sample(spark, sample_data, output) -> dict:
    return run_jobs_concurrently(spark, sample_data, str(output))


@pytest.fixture(scope="module")
def on_nothing(spark, sample_data, tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{sample_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return run_jobs_concurrently(spark, str(folder), None)


@pytest.fixture
def labelled(on_sample, sample_data):
    labels = run_sql("FROM labels", sample_data).to_pandas()
    return lambda name: on_sample[name].result().to_pandas().merge(labels, on="doc_id")


@pytest.mark.parametrize("name", [*JOBS, "pipeline"])
def test_empty_input_returns_empty_result_with_same_columns(
    on_sample, on_nothing, name
):
    sample_result = on_sample[name].result()
    empty_result = on_nothing[name].result()
    assert sample_result.num_rows > 0 and (
        empty_result.num_rows,
        empty_result.column_names,
    ) == (0, sample_result.column_names)


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "warc_round_trip", "benchmark_overlap"]
)
def test_job_matches_reference_sql(on_sample, sample_data, name):
    assert_matches_sql(
        on_sample[name].result(),
        getattr(definitions, f"{name.upper()}_SQL"),
        sample_data,
    )


def test_detects_toxicity_in_held_out_documents(labelled):
    held_out_df = labelled("toxicity_scores").query("held_out")
    assert (held_out_df.predicted == held_out_df.toxic).mean() > 0.9
    assert roc_area(held_out_df.toxic, held_out_df.score) > 0.8


def test_outliers_match_low_quality_labels(labelled):
    quality_df = labelled("quality_verdicts").query("not base_failed")
    assert (quality_df.kept == quality_df.quality).mean() > 0.98


def test_tree_model_outperforms_root_baseline_on_held_out_documents(on_sample):
    held_out_df = (
        on_sample["language_model_scores"].result().to_pandas().query("held_out")
    )
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.8


def test_jobs_write_output_files(spark, on_sample, sample_data, output):
    shards = spark.read.parquet(f"{output}/shards")
    assert shards.count() == read_table(spark, sample_data, "documents").count()
    assert "text" in shards.columns
    assert "kept" in spark.read.parquet(f"{output}/repeated_passages").columns
    assert list(output.glob("archive/records/*.warc.gz"))


def test_shard_assignment_matches_with_and_without_output_folder(
    spark, sample_data, tmp_path
):
    jobs.shard_assignment(spark, sample_data, str(tmp_path), n_shards=4)
    assignments_df = jobs.shard_assignment(spark, sample_data, n_shards=4).drop(
        "law", "grown_shard"
    )
    shards = spark.read.parquet(f"{tmp_path}/shards").fillna({"text": ""})
    written_df = shards.selectExpr(
        "doc_id", "octet_length(text) + 16", "crc32(text)", "shard", "slot"
    )
    assert set(assignments_df.collect()) == set(written_df.collect())


def test_jobs_are_subcommands():
    options = build_parser([jobs]).parse_args(
        "url_verdicts in --rules org/=block".split()
    )
    assert options.rules == {"org/": "block"}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    question = generate_text(900, 14)
    benchmark_df = create_local_df(spark, [(1, question)], "item_id int, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = (
        make_document_rows([generate_text(seed, 150) for seed in range(100)])
        + make_edge_case_rows()
    )
    rows += make_document_rows(
        [generate_text(seed, 150) for seed in range(100, 110)],
        source="books",
        first=100,
    )
    low_quality_text, near_duplicate_text = generate_text(200, 150).replace(
        " ", "### "
    ), replace_random_words(generate_text(5, 150), 1, 1)
    rows += make_document_rows(
        [
            low_quality_text,
            near_duplicate_text,
            f"{generate_text(202, 150)} {question}",
        ],
        first=200,
    )

    docs, ids_by_stage = documents(spark, rows), [[row[0] for row in rows]]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])
    (
        input_ids,
        filtered_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = ids_by_stage
    assert set(input_ids) - set(filtered_ids) == {200, -1, -2, -3, -5, -6}
    assert set(filtered_ids) - set(deduplicated_ids) == {201} and len(
        deduplicated_ids
    ) == len(set(deduplicated_ids))
    assert set(deduplicated_ids) - set(decontaminated_ids) == {202}
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )
    assert sorted(sharded_ids, key=str) == sorted(
        mixed_ids, key=str
    ) and docs.columns == [*columns, "shard", "slot"]
