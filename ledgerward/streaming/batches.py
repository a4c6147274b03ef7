"""Micro-batch stream processing with idempotent writes.

After a failure, Spark replays the unfinished micro-batch with the same batch id and the same lines.
Every write here therefore either overwrites that batch's earlier output or detects that it completed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerward.session import create_local_df
from ledgerward.sources.delimited import CSV_DIALECT
from ledgerward.sources.sinks import write_csv
from ledgerward.workspace import path_exists

TRIGGER_INTERVAL = "1 second"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    follow: bool,
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint in `folder`.

    With `follow`, trigger a batch every second until stopped. Otherwise return once all available
    data has been processed.
    """
    trigger = {"processingTime": TRIGGER_INTERVAL} if follow else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_csv(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch to a CSV folder as its own partition, which is overwritten on replay."""
    write_csv(df, f"{folder}/batch={batch_id}", mode="overwrite")


def read_appended_numeric_csv(
    spark: SparkSession, folder: str, schema: str
) -> DataFrame:
    """Read the numeric records written by `append_csv`. The result is empty if `folder` is missing."""
    empty_df = create_local_df(spark, [], schema)
    if not path_exists(spark, folder):
        return empty_df
    appended_df = (
        spark.read.schema(schema).options(**CSV_DIALECT).csv(folder, header=True)
    )
    return appended_df.select(*empty_df.columns)
