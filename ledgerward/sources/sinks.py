"""Writers for job results. Each result goes to its own subfolder of the job's output folder.

A write fails if its folder already exists, unless the caller specifies another save mode.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.session import map_concurrently
from ledgerward.sources.delimited import CSV_DIALECT
from ledgerward.workspace import truncate_lineage, path_exists

# Some clusters disable the `_SUCCESS` marker, so writes that rely on it enable it explicitly.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Spark's CSV writer trims whitespace by default.
_LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_ESCAPES = {"\\": r"\\", ",": r"\,", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
_NULL_FIELD = r"\N"
_MAX_CONCURRENT_WRITES = 4


def write_csv(
    df: DataFrame, path: str, mode: str = "error", single_file: bool = False
) -> None:
    """Write CSV with a header, in a format that round-trips through `read_export`.

    `single_file` sends all rows through one task, so use it only for small results.
    """
    df = df.repartition(1) if single_file else df
    df.write.mode(mode).options(**_LOSSLESS_CSV_OPTIONS).csv(path, header=True)


def write_csv_tables(
    tables: Mapping[str, DataFrame], folder: str, mode: str = "error"
) -> None:
    """Write several tables as CSV concurrently, each to `<folder>/<name>`."""

    def write(name: str) -> None:
        write_csv(tables[name], f"{folder}/{name}", mode)

    map_concurrently(
        next(iter(tables.values())).sparkSession, write, tables, _MAX_CONCURRENT_WRITES
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row."""
    df.write.json(path, ignoreNullFields=False)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a typed Parquet table."""
    df.write.parquet(path, partitionBy=partition_by)


def write_key_values(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    r"""Write `key<TAB>value` lines, sorted by key.

    The key columns come before the tab and all others after it, comma-separated. Null is written as
    `\N`. Commas, tabs and line breaks inside a value are escaped with a backslash.
    """
    value_columns = [name for name in df.columns if name not in keys]
    key_and_value = [
        F.concat_ws(",", *map(_escape_field, columns))
        for columns in (keys, value_columns)
    ]
    line = F.concat_ws("\t", *key_and_value)
    df.orderBy(*keys).select(line).write.text(path)


def deliver_key_values(
    result: DataFrame, output: str | None, name: str, keys: Sequence[str]
) -> DataFrame:
    """Return `result`, first writing it as key-value lines to `<output>/<name>` if `output` is set."""
    if output:
        # Avoid recomputation: sorting reads its input twice, and the caller may read it again.
        result = truncate_lineage(result)
        write_key_values(result, f"{output}/{name}", keys)
    return result


def export_csv(result: DataFrame, output: str | None, name: str) -> DataFrame:
    """Return `result`, first writing it as CSV with a header to `<output>/<name>` if `output` is set."""
    if output:
        write_csv(result, f"{output}/{name}")
    return result


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a write to `path` with `SUCCESS_MARKER_OPTIONS` has completed."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _escape_field(name: str) -> Column:
    text = F.col(name).cast("string")
    for character, escape in _FIELD_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(_NULL_FIELD))
