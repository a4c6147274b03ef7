"""Read and parse the uploaded JSON files of patient demographic and health records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.sources.datasets import (
    PATIENT_DEMOGRAPHICS,
    PATIENT_HEALTH,
    PATIENT_REGISTER,
    PATIENT_UPLOADS,
    load,
)
from ledgerward.sources.json_documents import parse_documents, read_documents

UPLOAD_DATASETS = {"demographic": PATIENT_DEMOGRAPHICS, "health": PATIENT_HEALTH}
_RECORD_TYPES = {**PATIENT_DEMOGRAPHICS.types, **PATIENT_HEALTH.types}


def read_uploads(
    spark: SparkSession, source: str, health: str | None = None
) -> DataFrame:
    """Read the uploads into the columns `file_id`, `half` (the dataset name) and `body`.

    If `health` is omitted, `source` holds an uploads table. Otherwise, `source` and `health` are the
    demographic and health upload folders, and the result includes `path`, hashed to give `file_id`.
    """
    if health is None:
        return load(spark, source, PATIENT_UPLOADS)
    demographic_files, health_files = (
        read_documents(spark, folder).withColumn("half", F.lit(dataset_name))
        for dataset_name, folder in zip(UPLOAD_DATASETS, [source, health], strict=True)
    )
    files = demographic_files.union(health_files)
    return files.select(F.xxhash64("path").alias("file_id"), "half", "path", "body")


def parse_all_records(uploads: DataFrame) -> DataFrame:
    """Parse all records with the combined schema, emitting one flagged row per malformed file."""
    records = parse_documents(uploads, _RECORD_TYPES)
    return records.select(
        "file_id", "record_no", "half", "malformed", *PATIENT_REGISTER.columns
    )


def parse_dataset_records(
    uploads: DataFrame, dataset_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse one dataset into a typed table. Only its files and the requested columns are parsed."""
    types = {
        name: UPLOAD_DATASETS[dataset_name].types[name]
        for name in columns or UPLOAD_DATASETS[dataset_name].columns
    }
    records = parse_documents(
        uploads.filter(F.col("half") == dataset_name).select("body"), types
    )
    return records.filter(~F.col("malformed")).select(*types)
