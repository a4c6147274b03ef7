"""Tests for streaming jobs under restarts, crashes and arbitrary micro-batch boundaries.

All feed lines here, including the malformed ones, are synthetic.
"""

import os
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerward.definitions import load_sql_definition
from ledgerward.ml.training import score
from ledgerward.session import create_local_df
from ledgerward.sources.datasets import PATIENT_FEED, load
from ledgerward.streaming import graph_stats, jobs, latest, scoring, tiered
from ledgerward.streaming.feeds import read_feeds
from tests.helpers import assert_same_rows, reference_components, run_sql, write_dataset

VALID_LINE = "7,1,64,4,1,0,1,3,0,181.5,31.2,2"


@pytest.fixture
def interrupted(spark, awkward_data, tmp_path, monkeypatch):
    """Run a job on the edge-case feed one file at a time, with a crash and restart on the second file."""

    def run_with_crash(job, module, func_name: str, **options):
        """Run `job`, injecting the crash immediately after `func_name` in `module` returns."""
        original_func = getattr(module, func_name)

        def call_then_crash(*args):
            original_func(*args)
            raise RuntimeError("simulated crash")

        for file_index, path in enumerate(
            sorted(Path(awkward_data).glob("patient_feed.parquet/*"))
        ):
            source = write_dataset(
                tmp_path / "in",
                PATIENT_FEED,
                pq.read_table(path).to_pylist(),
                file_index,
            )
            if file_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(module, func_name, call_then_crash)
                    with pytest.raises(
                        StreamingQueryException, match="simulated crash"
                    ):
                        job(spark, source, str(tmp_path), **options)
            result_df = job(spark, source, str(tmp_path), **options)
        return result_df

    return run_with_crash


def reference_graph_reports(scored_rows) -> list[tuple]:
    rows_by_second, reports = defaultdict(list), []
    for row in scored_rows:
        rows_by_second[row.received_at.replace(microsecond=0)].append(row)
    for second, rows in rows_by_second.items():
        patient_ids = {row.id for row in rows}
        cohort_ids = {row.id for row in rows if row.hypertension == 1 and row.age < 60}
        edges = {
            (row.id, str(row.prediction)) for row in rows if row.smoking_status != 3
        }
        linked_ids = {patient_id for patient_id, _ in edges}
        components = reference_components([*edges, *zip(patient_ids, patient_ids)])
        size_counts = Counter(map(len, set(map(frozenset, components.values()))))
        degrees = Counter(
            int(outcome) for patient_id, outcome in edges if patient_id in cohort_ids
        )
        counts = map(
            len,
            [
                rows,
                patient_ids,
                patient_ids - linked_ids,
                cohort_ids & linked_ids,
                components,
                edges,
            ],
        )
        summary = (size_counts.total(), max(degrees.values(), default=0))
        reports.append(
            (
                second,
                *counts,
                *summary,
                sorted(size_counts.items()),
                sorted(degrees.items()),
            )
        )
    return reports


def test_archive_recovers_from_crash(interrupted, awkward_data):
    archive_df = interrupted(jobs.stream_archive_records, scoring, "append_csv")
    assert_same_rows(
        archive_df, run_sql(load_sql_definition("stream_archive_records"), awkward_data)
    )


def test_latest_records_recover_from_crash(spark, interrupted, awkward_data, tmp_path):
    latest_df = interrupted(jobs.stream_latest_patient_record, tiered, "create_marker")
    assert_same_rows(
        latest_df,
        run_sql(load_sql_definition("stream_latest_patient_record"), awkward_data),
    )
    assert_same_rows(
        latest.get_patient_table(f"{tmp_path}/stream_latest_patient_record").read(
            spark
        ),
        latest_df,
    )


class TestUpsert:
    @pytest.fixture
    def deliver(self, spark, tmp_path, monkeypatch):
        """Write a feed file with one line per patient, run the job, and return sorted per-patient line counts."""
        monkeypatch.setattr(tiered, "RUNS_PER_TIER", 2)
        (tmp_path / "in").mkdir()

        def ingest_file(file_name, id_prefixes) -> list[int]:
            (tmp_path / "in" / file_name).write_text(
                "".join(f"{prefix}{VALID_LINE}\n" for prefix in id_prefixes)
            )
            latest_df = jobs.stream_latest_patient_record(
                spark, f"{tmp_path}/in", str(tmp_path)
            )
            return sorted(row.n_lines for row in latest_df.collect())

        return ingest_file

    @staticmethod
    def table_files(output_dir) -> set[Path]:
        return set(output_dir.glob("*/patients/*/*.parquet"))

    def test_small_batch_writes_only_upserted_rows(self, deliver, tmp_path):
        deliver("first.txt", range(2000))
        existing_files = self.table_files(tmp_path)
        assert deliver("second.txt", range(100)) == [1] * 1900 + [2] * 100
        assert existing_files <= self.table_files(tmp_path)
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in self.table_files(tmp_path) - existing_files
            )
            == 100
        )

    def test_incomplete_compaction_is_retried(self, deliver, tmp_path, monkeypatch):
        def truncate_new_files_and_crash(*args):
            for path in self.table_files(tmp_path) - existing_files:
                path.write_bytes(b"")
            raise RuntimeError("simulated crash")

        deliver("first.txt", range(50))
        deliver("second.txt", [4])
        existing_files = self.table_files(tmp_path)
        with monkeypatch.context() as patch:
            patch.setattr(tiered, "create_marker", truncate_new_files_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                deliver("third.txt", [5])
        assert deliver("fourth.txt", [6]) == [1] * 47 + [2] * 3

    def test_keeps_record_from_latest_file_and_compacts_old_runs(
        self, spark, deliver, tmp_path
    ):
        for age in range(50, 60):
            path = tmp_path / "in" / f"{age * 7 % 10}.txt"
            path.write_text(
                "\n".join(VALID_LINE.replace("64", str(value)) for value in (1, age))
            )
            os.utime(path, (1.7e9 + age, 1.7e9 + age))
        latest_df = jobs.stream_latest_patient_record(
            spark, f"{tmp_path}/in", str(tmp_path), batch_bytes=1
        )
        assert [(row.age, row.n_lines) for row in latest_df.collect()] == [(59, 20)]
        assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 10
        assert len(list(tmp_path.glob("*/patients/run-*"))) == 5

    def test_rejects_stale_batch_id_after_checkpoint_loss(self, spark, tmp_path):
        table = tiered.TieredTable(str(tmp_path), "id bigint", lambda df: df.distinct())
        table.upsert(spark.range(1), batch_id=3)
        with pytest.raises(ValueError, match="at batch 3"):
            table.upsert(spark.range(1), batch_id=0)


def test_graph_reports_with_disconnected_outcomes(spark):
    # Each record is (second, patient ID, smoking status, prediction).
    records = [(0, 1, 3, 1), (1, 1, 0, 1), (2, 1, 0, 0), (2, 2, 0, 1)]
    records += [(3, 1, 0, 0), (3, 2, 0, 0), (3, 3, 0, 1), (3, 4, 3, 1)]
    scored_df = create_local_df(
        spark, records, "at int, id long, smoking_status int, prediction int"
    ).selectExpr(
        "*",
        "make_timestamp_ntz(2023, 1, 1, 0, 0, at) AS received_at",
        "id % 2 AS hypertension",
        "59 AS age",
    )
    reports_df = graph_stats.build_graph_reports(
        graph_stats.build_patient_links(scored_df)
    )
    assert_same_rows(reports_df, reference_graph_reports(scored_df.collect()))


def test_backfill_limits_rows_per_file_and_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        backfill_df = jobs.patients_feed_backfill(
            spark, awkward_data, str(tmp_path), rows_per_file=70
        )
    assert backfill_df.count() == 900
    line_counts = [
        len(path.read_text().splitlines()) for path in tmp_path.glob("*/feed/part-*")
    ]
    assert (max(line_counts), sum(line_counts)) == (70, 900)


def test_follow_mode_processes_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    commits_dir = tmp_path / "stream_archive_records/checkpoint/commits"
    with ThreadPoolExecutor(1) as pool:
        job_dirs = [f"{tmp_path}/in", str(tmp_path)]
        future = pool.submit(jobs.stream_archive_records, spark, *job_dirs, follow=True)
        try:
            for batch_id in ("0", "1"):
                (tmp_path / batch_id).write_text(VALID_LINE)
                (tmp_path / batch_id).rename(tmp_path / "in" / batch_id)
                deadline = time.monotonic() + 60
                while not (commits_dir / batch_id).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 2


def test_socket_feed_columns_match_feed_schema(spark):
    # No socket connection is opened until a query starts.
    lines_df = read_feeds(
        spark, "socket://feed.invalid:9999", "socket://feed.invalid:9998"
    )
    assert lines_df.isStreaming
    assert dict(lines_df.dtypes).items() <= PATIENT_FEED.types.items()
