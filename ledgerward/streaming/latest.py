"""Maintain a table of the latest record for each patient from the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.session import to_ddl_schema
from ledgerward.streaming.records import RECORD_TYPES
from ledgerward.streaming.tiered import TieredTable

_VERSION_TYPES = {**RECORD_TYPES, "line_id": "bigint", "sent_at": "timestamp_ntz"}


def get_patient_table(folder: str) -> TieredTable:
    """Return the job's `patients` table, which holds each patient's latest record and line count."""
    return TieredTable(
        f"{folder}/patients",
        to_ddl_schema({**_VERSION_TYPES, "n_lines": "bigint"}),
        _get_latest_records,
    )


def upsert_latest(records: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert a micro-batch's accepted records into the `patients` table."""
    get_patient_table(folder).upsert(
        _get_latest_records(records.filter("accepted").withColumn("n_lines", F.lit(1))),
        batch_id,
    )


def _get_latest_records(versions: DataFrame) -> DataFrame:
    """Return each patient's latest record by `sent_at`, then `line_id`; null timestamps rank oldest.

    The result is independent of arrival order, so late data is handled without a watermark.
    """
    value_columns = [name for name in _VERSION_TYPES if name != "id"]
    latest_record = F.max_by(F.struct(*value_columns), F.struct("sent_at", "line_id"))
    latest_df = versions.groupBy("id").agg(
        latest_record.alias("latest"), F.sum("n_lines").alias("n_lines")
    )
    return latest_df.select("id", "latest.*", "n_lines")
