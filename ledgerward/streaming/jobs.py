"""Entry points for the streaming jobs.

A feed (`source` or `second_feed`) is a folder of text files, a receiver's Parquet log, a data folder
containing such a log, or `socket://host:port`. Each job writes its results and checkpoint to
`<output>/<job>` and resumes from that checkpoint when rerun with the same output. If `output` is not
set, it starts in a new scratch path under the shared checkpoint directory. With `follow`, a job runs
until stopped; otherwise it processes the available data in micro-batches of about `batch_bytes` and
returns its cumulative results.

The three graph jobs are views of the same stream and share `<output>/stream_graph_stats`.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.plans.models.publishing import saved_model
from ledgerward.sources.datasets import ENCODED_PATIENTS, load
from ledgerward.streaming.batches import read_appended_numeric_csv, run_stream
from ledgerward.streaming.feeds import BATCH_BYTES, read_feeds, write_feed_files
from ledgerward.streaming.graph_stats import (
    DETAIL_COLUMN_TYPES,
    report_batch,
    get_report_table,
)
from ledgerward.streaming.latest import get_patient_table, upsert_latest
from ledgerward.streaming.records import parse_records
from ledgerward.streaming.scoring import (
    ARCHIVE_SCHEMA,
    PREDICTION_SCHEMA,
    archive_batch,
    score_batch,
)
from ledgerward.workspace import new_scratch_path


def stream_archive_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Parse every feed line into typed columns and append it to the CSV `archive`."""
    folder = _resolve_job_folder(spark, output, "stream_archive_records")
    return _run_archive_stream(
        read_feeds(spark, source, second_feed, batch_bytes), folder, follow
    )


def stream_score_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    model: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
    preview: int = 0,
) -> DataFrame:
    """Score each incoming record for stroke risk using the model saved at the path `model`.

    Writes `archive` and `predictions`, and routes lines with missing values to `quarantine`.
    `preview` is the number of predictions to print per micro-batch.
    """
    folder = _resolve_job_folder(spark, output, "stream_score_patients")
    pipeline_model = saved_model(spark, model, source)
    lines = read_feeds(spark, source, second_feed, batch_bytes)
    batch_handler = partial(
        score_batch, folder=folder, model=pipeline_model, preview=preview
    )
    run_stream(parse_records(lines), batch_handler, folder, follow)
    predictions = read_appended_numeric_csv(
        spark, f"{folder}/predictions", PREDICTION_SCHEMA
    )
    return predictions.select("line_id", "id", "probability", "prediction")


def stream_graph_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    model: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Compute statistics for the graph of patients and predicted outcomes in each one-second window."""
    lines = read_feeds(spark, source, second_feed, batch_bytes)
    reports = _run_graph_report_stream(
        lines, saved_model(spark, model, source), output, follow
    )
    return reports.drop(*DETAIL_COLUMN_TYPES)


def stream_graph_component_sizes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    model: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Count connected components by size in each one-second window, smallest first."""
    lines = read_feeds(spark, source, second_feed, batch_bytes)
    reports = _run_graph_report_stream(
        lines, saved_model(spark, model, source), output, follow
    )
    return reports.select("batch_start", F.inline("component_sizes")).orderBy(
        "batch_start", "component_size"
    )


def stream_graph_cohort_degrees(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    model: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Rank predicted outcomes per one-second window by in-degree from hypertensive patients under 60."""
    lines = read_feeds(spark, source, second_feed, batch_bytes)
    reports = _run_graph_report_stream(
        lines, saved_model(spark, model, source), output, follow
    )
    in_degrees = reports.select("batch_start", F.inline("cohort_in_degrees"))
    return in_degrees.orderBy("batch_start", F.desc("in_degree"), "prediction")


def stream_latest_patient_record(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    second_feed: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    follow: bool = False,
) -> DataFrame:
    """Upsert each patient's latest record into `patients`, handling duplicate and late-arriving lines."""
    folder = _resolve_job_folder(spark, output, "stream_latest_patient_record")
    lines = read_feeds(spark, source, second_feed, batch_bytes)
    run_stream(
        parse_records(lines), partial(upsert_latest, folder=folder), folder, follow
    )
    return get_patient_table(folder).read(spark)


def patients_feed_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rows_per_file: int = 1000,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay the encoded patients in `source` as a feed and archive the streamed records.

    The generated files remain in `feed`, which can be used as the source of any streaming job.
    """
    folder = _resolve_job_folder(spark, output, "patients_feed_backfill")
    write_feed_files(
        load(spark, source, ENCODED_PATIENTS), f"{folder}/feed", rows_per_file
    )
    lines = read_feeds(spark, f"{folder}/feed", batch_bytes=batch_bytes)
    return _run_archive_stream(lines, folder, follow=False).drop("line_id")


def _run_archive_stream(lines: DataFrame, folder: str, follow: bool) -> DataFrame:
    run_stream(
        parse_records(lines), partial(archive_batch, folder=folder), folder, follow
    )
    return read_appended_numeric_csv(
        lines.sparkSession, f"{folder}/archive", ARCHIVE_SCHEMA
    )


def _run_graph_report_stream(
    lines: DataFrame, model: PipelineModel, output: str | None, follow: bool
) -> DataFrame:
    folder = _resolve_job_folder(lines.sparkSession, output, "stream_graph_stats")
    run_stream(
        parse_records(lines),
        partial(report_batch, folder=folder, model=model),
        folder,
        follow,
    )
    return get_report_table(folder).read(lines.sparkSession)


def _resolve_job_folder(spark: SparkSession, output: str | None, job: str) -> str:
    return f"{output or new_scratch_path(spark, 'stream')}/{job}"
