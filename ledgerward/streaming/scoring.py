"""Archive and score micro-batches of parsed feed records."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.ml.training import score
from ledgerward.session import to_ddl_schema, map_concurrently
from ledgerward.streaming.batches import append_csv
from ledgerward.streaming.records import RECORD_TYPES
from ledgerward.workspace import cached

_ARCHIVE_TYPES = {"line_id": "bigint", **RECORD_TYPES}
ARCHIVE_SCHEMA = to_ddl_schema(_ARCHIVE_TYPES)
PREDICTION_SCHEMA = "id bigint, prediction int, probability double, line_id bigint"
_FEWEST_ROWS_PER_TASK = 20_000

log = logging.getLogger(__name__)


def archive_batch(records: DataFrame, batch_id: int, folder: str) -> None:
    """Append all records, including incomplete ones, to `archive`."""
    if not records.isEmpty():
        append_csv(records.select(*_ARCHIVE_TYPES), f"{folder}/archive", batch_id)


def score_batch(
    records: DataFrame,
    batch_id: int,
    folder: str,
    model: PipelineModel,
    preview: int = 0,
) -> None:
    """Append all records to `archive`, scores to `predictions` and invalid lines to `quarantine`."""
    with cached(records):
        counts = dict(records.groupBy("accepted").count().collect())
        n_accepted = counts.get(True, 0)
        n_rejected = counts.get(False, 0)
        # Coalesce small batches, since every task deserializes the model and writes its own files.
        batch_df = records.coalesce(
            1 + (n_accepted + n_rejected) // _FEWEST_ROWS_PER_TASK
        )
        scored_df = score(model, batch_df.filter("accepted")).withColumnRenamed(
            "score", "probability"
        )
        predictions = scored_df.select("id", "prediction", "probability", "line_id")
        sinks = [
            ("predictions", n_accepted, predictions),
            ("archive", n_accepted + n_rejected, batch_df.select(*_ARCHIVE_TYPES)),
            (
                "quarantine",
                n_rejected,
                batch_df.filter(~F.col("accepted")).select("line_id", "line"),
            ),
        ]
        pending_writes = {
            f"{folder}/{name}": df for name, n_rows, df in sinks if n_rows
        }
        map_concurrently(
            records.sparkSession,
            lambda path: append_csv(pending_writes[path], path, batch_id),
            pending_writes,
            len(sinks),
        )
        if preview and n_accepted:
            predictions.show(preview)
    log.info(
        "batch %d: %d lines scored, %d quarantined", batch_id, n_accepted, n_rejected
    )
