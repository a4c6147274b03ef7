"""A merge-on-read table for streaming upserts whose cost scales with batch size, not table size.

Each batch is written as a separate *run*, and runs are merged on read. Compaction is tiered: when a
tier is full, the next batch compacts it and the tiers below into one run in the next tier. Each row
is therefore rewritten once per tier, and a year of batches needs only a few dozen folders.

A run is committed once its marker file exists, and is only written to a folder with no active run.
A crash therefore leaves the table unchanged, and retrying a batch is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerward.session import create_local_df
from ledgerward.workspace import create_marker, list_matching_names

RUNS_PER_TIER = 7


@dataclass(frozen=True)
class TieredTable:
    """A table of Parquet runs under `folder`. `combine` reduces rows matching `schema` to one per key.

    Runs are sorted by the `order` columns, if any, so filters on those columns can skip most files.
    """

    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row per key. Consume the result promptly, as later batches reuse the folders."""
        runs = [run for tier in self._tiers(self._progress(spark)[0]) for run in tier]
        if not runs:
            return create_local_df(spark, [], self.schema)
        df = spark.read.schema(self.schema).parquet(*runs)
        return self.combine(df) if len(runs) > 1 else df

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. `updates` must have one row per key."""
        spark = updates.sparkSession
        n_batches, last_batch_id = self._progress(spark)
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder} is at batch {last_batch_id}, but the stream is at {batch_id}"
            )
        if batch_id == last_batch_id:
            return
        level, runs = next(
            (level, runs)
            for level, runs in enumerate(self._tiers(n_batches + 1))
            if runs
        )
        if runs_to_compact := [
            run for tier in self._tiers(n_batches)[:level] for run in tier
        ]:
            updates = self.combine(
                updates.unionByName(
                    spark.read.schema(self.schema).parquet(*runs_to_compact)
                )
            )
        (updates.orderBy(*self.order) if self.order else updates).write.parquet(
            runs[-1], mode="overwrite"
        )
        create_marker(spark, f"{runs[-1]}/_batch-{n_batches + 1}-{batch_id}")

    def _progress(self, spark: SparkSession) -> tuple[int, int]:
        """Return the number of committed batches and the last committed batch id."""
        markers = list_matching_names(spark, f"{self.folder}/run-*/_batch-*")
        return max(
            (tuple(map(int, name.split("-")[1:])) for name in markers), default=(0, -1)
        )

    def _tiers(self, n_batches: int) -> list[list[str]]:
        """Return the active run paths after `n_batches` batches, grouped by tier, lowest first."""
        tiers = []
        while n_batches:
            n_batches, n_runs = divmod(n_batches, RUNS_PER_TIER + 1)
            tiers.append(
                [
                    f"{self.folder}/run-{len(tiers)}-{run_index}"
                    for run_index in range(n_runs)
                ]
            )
        return tiers
