"""Entry points for ad hoc SQL queries and CSV schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.plans.stroke.analyses import SMOKING_SHARE_STATEMENTS
from ledgerward.sources.datasets import CATALOG_PREFIX, is_csv, read_table
from ledgerward.sources.delimited import (
    cast_inferred_types,
    infer_column_types,
    read_csv,
)
from ledgerward.sources.named_sql import run_statements
from ledgerward.sources.sinks import export_csv, write_table
from ledgerward.workspace import truncate_lineage

_PATIENT_HALVES = {
    "patient_demographics": "patient_demographics.parquet",
    "patient_health": "patient_health.parquet",
}


def sql_over_named_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: Mapping[str, str] = _PATIENT_HALVES,
    statements: Mapping[str, str] = SMOKING_SHARE_STATEMENTS,
) -> DataFrame:
    """Run a sequence of named SQL statements against named tables and return the last result.

    Each table is a Parquet or CSV path relative to `source`, or `table:<name>` for a catalog table.
    A statement can reference earlier results by name. The default statements compute the share of
    each smoking status within each stroke outcome.
    """
    input_dfs = {
        name: _read_source(spark, source, location) for name, location in tables.items()
    }
    name, result_df = run_statements(spark, statements, input_dfs).popitem()
    return export_csv(result_df, output, name)


def csv_column_types(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    null_text: str = "",
    as_text: bool = False,
) -> DataFrame:
    """Infer the column types of CSV files with a header row, and count their empty fields.

    If `output` is set, also writes the typed rows as the table `csv_rows`. `as_text` keeps every
    column as a string.
    """
    raw_df = read_csv(spark, source, infer=False, null_text=null_text)
    column_types_df = infer_column_types(raw_df)
    if as_text:
        column_types_df = column_types_df.withColumn("kind", F.lit("text"))
    if output:
        column_types_df = truncate_lineage(column_types_df)
        write_table(cast_inferred_types(raw_df, column_types_df), f"{output}/csv_rows")
    return export_csv(column_types_df, output, "csv_column_types")


def _read_source(spark: SparkSession, folder: str, location: str) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return read_table(spark, location)
    path = f"{folder}/{location}"
    return read_csv(spark, path) if is_csv(spark, path) else read_table(spark, path)
