"""Input dataset schemas, and helpers that resolve and load a dataset from a job's `source`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerward.session import to_ddl_schema
from ledgerward.sources.delimited import add_file_order_index, read_delimited
from ledgerward.workspace import path_exists

CATALOG_PREFIX = "table:"


@dataclass(frozen=True)
class Dataset:
    """A named table and its column types, in CSV column order.

    `sequence` names an index column that is absent from CSV files and is generated in file order.
    CSV files may also omit the last `n_optional` columns.
    """

    name: str
    types: Mapping[str, str]
    sequence: str | None = None
    n_optional: int = 0

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.types)

    @property
    def csv_types(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.types.items()
            if name != self.sequence
        }


CARD_SALES = Dataset(
    "card_sales",
    {
        "sale_id": "bigint",
        "transaction_date": "string",
        "product": "string",
        "price": "bigint",
        "payment_type": "string",
        "name": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "account_created": "string",
        "last_login": "string",
        "latitude": "double",
        "longitude": "double",
    },
    sequence="sale_id",
)

# Indexing CSV records takes an extra pass, which order-independent analyses can skip.
CARD_SALES_WITHOUT_ID = Dataset(CARD_SALES.name, CARD_SALES.csv_types)

SALES_EXPORT_LINES = Dataset(
    "card_sales_csv", {"line_id": "bigint", "file_name": "string", "line": "string"}
)

BANK_CUSTOMERS = Dataset(
    "bank_customers",
    {
        "clientnum": "bigint",
        "attrition_flag": "string",
        "customer_age": "int",
        "gender": "string",
        "dependent_count": "int",
        "education_level": "string",
        "marital_status": "string",
        "income_category": "string",
        "card_category": "string",
        "months_on_book": "int",
        "total_relationship_count": "int",
        "months_inactive_12_mon": "int",
        "contacts_count_12_mon": "int",
        "credit_limit": "double",
        "total_revolving_bal": "double",
        "avg_open_to_buy": "double",
        "total_amt_chng_q4_q1": "double",
        "total_trans_amt": "bigint",
        "total_trans_ct": "bigint",
        "total_ct_chng_q4_q1": "double",
        "avg_utilization_ratio": "double",
        "legacy_score_1": "double",
        "legacy_score_2": "double",
    },
    n_optional=2,
)

PATIENT_REGISTER = Dataset(
    "patients_raw",
    {
        "id": "bigint",
        "gender": "string",
        "age": "double",
        "hypertension": "int",
        "heart_disease": "int",
        "ever_married": "string",
        "work_type": "string",
        "residence_type": "string",
        "avg_glucose_level": "double",
        "bmi": "string",
        "smoking_status": "string",
        "stroke": "int",
    },
)

PATIENT_DEMOGRAPHICS = Dataset(
    "patient_demographics",
    {
        "id": "bigint",
        "gender": "string",
        "age": "int",
        "ever_married": "string",
        "work_type": "string",
        "residence_type": "string",
    },
)

PATIENT_HEALTH = Dataset(
    "patient_health",
    {
        "id": "bigint",
        "hypertension": "int",
        "heart_disease": "int",
        "avg_glucose_level": "double",
        "bmi": "double",
        "smoking_status": "string",
        "stroke": "int",
    },
)

PATIENT_UPLOADS = Dataset(
    "patient_json_files", {"file_id": "bigint", "half": "string", "body": "string"}
)

ENCODED_PATIENTS = Dataset(
    "patients_numeric",
    {
        "id": "bigint",
        "gender": "int",
        "age": "int",
        "age_range": "int",
        "hypertension": "int",
        "heart_disease": "int",
        "ever_married": "int",
        "work_type": "int",
        "residence_type": "int",
        "avg_glucose_level": "double",
        "bmi": "double",
        "smoking_status": "int",
        "stroke": "int",
    },
)

PATIENT_FEED = Dataset(
    "patient_feed",
    {
        "line_id": "bigint",
        "feed": "string",
        "received_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
        "line": "string",
    },
)


def is_data_folder(spark: SparkSession, source: str, dataset: Dataset) -> bool:
    """Return whether `source` is a folder that contains the dataset as `<name>.parquet`."""
    return path_exists(spark, f"{source}/{dataset.name}.parquet")


def is_table(spark: SparkSession, source: str, dataset: Dataset) -> bool:
    """Return whether `source` stores the dataset as a catalog or Parquet table rather than raw files."""
    if source.startswith(CATALOG_PREFIX) or source.endswith(".parquet"):
        return True
    return is_data_folder(spark, source, dataset) or path_exists(
        spark, f"{source}/*.parquet"
    )


def is_parquet(spark: SparkSession, source: str, dataset: Dataset) -> bool:
    """Return whether `load` reads the dataset directly from Parquet files."""
    return not source.startswith(CATALOG_PREFIX) and not _resolve_csv_path(
        spark, source, dataset
    )


def load(spark: SparkSession, source: str, dataset: Dataset) -> DataFrame:
    """Load a dataset. `source` is one of:

    - a data folder that contains it as `<name>.parquet` or `<name>.csv`;
    - a CSV file or a folder of them, with or without header lines;
    - a Parquet file or a folder of them;
    - `table:<name>` for a table or view in the catalog.
    """
    if not source.startswith(CATALOG_PREFIX) and is_data_folder(spark, source, dataset):
        return spark.read.schema(dataset.schema).parquet(
            f"{source}/{dataset.name}.parquet"
        )
    if csv_path := _resolve_csv_path(spark, source, dataset):
        df = read_delimited(spark, csv_path, dataset.csv_types, dataset.n_optional)
        return add_file_order_index(df, dataset.sequence) if dataset.sequence else df
    return read_table(spark, source)


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether `path` refers to CSV files or a folder of them."""
    return path.endswith((".csv", ".csv.gz")) or path_exists(
        spark, f"{path}/*.{{csv,csv.gz}}"
    )


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table (`table:<name>`) or a Parquet path."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(source)


def _resolve_csv_path(spark: SparkSession, source: str, dataset: Dataset) -> str | None:
    """Return the dataset's CSV path, or None if `source` does not resolve to CSV."""
    if source.startswith(CATALOG_PREFIX) or is_data_folder(spark, source, dataset):
        return None
    if path_exists(spark, f"{source}/{dataset.name}.csv"):
        return f"{source}/{dataset.name}.csv"
    return source if is_csv(spark, source) else None
