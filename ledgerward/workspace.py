"""Manage intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob has any matches. Works on any file system Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or []]


def create_marker(spark: SparkSession, path_str: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve_hadoop_path(spark, path_str)
    file_system.createNewFile(path)


def qualify_path(spark: SparkSession, path_str: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark would resolve it."""
    file_system, path = _resolve_hadoop_path(spark, path_str)
    return file_system.makeQualified(path).toString()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, keeping partitioning and row order stable."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def broadcast_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value once for all queries in the context, and destroy it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes.

    Otherwise they accumulate on executor disks until garbage collection triggers their removal.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


@dataclass(frozen=True)
class Stored:
    """A checkpointed DataFrame with the statistics operators use to choose an execution strategy.

    These are the row count, the estimated size in bytes, and `nullable`: the columns that contain nulls.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int
    nullable: frozenset[str]

    def renamed(self, *names: str) -> "Stored":
        """Return a copy with the columns renamed by position."""
        column_mapping = dict(zip(self.rows.columns, names, strict=True))
        nullable = frozenset(map(column_mapping.get, self.nullable))
        return replace(self, rows=self.rows.toDF(*names), nullable=nullable)


def store(rows: DataFrame | Stored) -> Stored:
    """Checkpoint `rows` and compute its statistics. A `Stored` input is returned unchanged.

    An `Observation` would avoid the second pass, but in Spark 4.1 its first use leaves the session
    unable to run `pyspark.ml` models that have a training summary.
    """
    if isinstance(rows, Stored):
        return rows
    checkpointed_df = truncate_lineage(rows)
    size_exprs = [_variable_size_sql(field) for field in rows.schema]
    row_size_expr = " + ".join(
        [str(_BYTES_PER_FIELD * len(size_exprs)), *filter(None, size_exprs)]
    )
    agg_exprs = [
        "count(*)",
        f"sum({row_size_expr})",
        *(f"count(`{name}`)" for name in rows.columns),
    ]
    ((n_rows, n_bytes, *non_null_counts),) = checkpointed_df.selectExpr(
        *agg_exprs
    ).collect()
    nullable = frozenset(
        name
        for name, n in zip(rows.columns, non_null_counts, strict=True)
        if n < n_rows
    )
    return Stored(checkpointed_df, n_rows, n_bytes or 0, nullable)


def _resolve_hadoop_path(spark: SparkSession, path_str: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _variable_size_sql(field: StructField) -> str | None:
    """Return SQL estimating the byte size of a string, binary or nested field, or None for other types."""
    dtype = field.dataType
    if isinstance(dtype, AtomicType) and not isinstance(
        dtype, (StringType, BinaryType)
    ):
        return None
    return f"zeroifnull(octet_length(string(`{field.name}`)))"
