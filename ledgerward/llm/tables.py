"""Shared DataFrame helpers for the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.operators.joins import hashable, lookup_join, sparse_lookup_join
from ledgerward.workspace import truncate_lineage, new_scratch_path, temporary_folder

Materialize = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, keeping its name. Nulls become empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)


def replace_spans(text: str, spans: str, replacement: str) -> Column:
    """Replace byte spans in a binary column and return the result as a string.

    The spans are structs of `start` and `end`, and must be sorted and non-overlapping.
    """
    starts = F.array_prepend(f"{spans}.end", 0)
    ends = F.array_append(f"{spans}.start", F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.col(text).substr(start + 1, end - start)
    )
    return F.array_join(segments.cast("array<string>"), replacement)


def document_key() -> Column:
    """Build a non-null key from `doc_id` and a hash of `text`. Duplicate rows share the same key."""
    return F.struct("doc_id", F.hash(utf8_bytes("text")).alias("text_hash"))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    Unlike a checkpoint, the copy is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materialize]:
    """Yield a `materialize` function whose tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda rows: materialize(rows, folder)


def join_totals(
    rows: DataFrame, totals_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate that has one row per join key.

    Materializing the aggregate gives it its own shuffle, which adaptive query execution needs in
    order to split a skewed key of `rows` across tasks.
    """
    return rows.join(truncate_lineage(totals_df), on, how)


def split_groups(
    rows: DataFrame, by: str, weight: Column, max_part_weight: int, salt_key: Column
) -> DataFrame:
    """Salt each group into `n_parts` parts of at most roughly `max_part_weight`, adding each row's `part`.

    The part is a hash of `salt_key`, so the assignment is deterministic across task retries.
    """
    n_parts = F.greatest(F.ceil(F.sum(weight) / max_part_weight), F.lit(1))
    sized_df = lookup_join(rows, rows.groupBy(by).agg(n_parts.alias("n_parts")), [by])
    return sized_df.withColumn("part", F.pmod(F.xxhash64(salt_key), F.col("n_parts")))


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct(rows["*"]).alias("row")


def content_hash(rows: DataFrame) -> Column:
    """Hash the packed `row` struct together with a null flag for each of its fields."""
    null_flags = (
        F.isnull(F.col("row")[name]) for name in rows.schema["row"].dataType.names
    )
    return F.xxhash64(hashable(rows.schema["row"]), *null_flags)


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each document into `row` and join it to `decisions`, which has one row per `key`.

    Documents are not shuffled as long as the measured size of `decisions` allows a broadcast.
    Otherwise the matching documents are shuffled, so only include decisions for the exceptions.
    """
    return sparse_lookup_join(
        docs.select(key.alias("key"), pack_row(docs)), decisions, ["key"], how
    )
