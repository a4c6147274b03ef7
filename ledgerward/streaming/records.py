"""Parse and serialize feed lines: a patient id and eleven features, separated by commas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_integer_part,
    plain_decimal,
)
from ledgerward.functions.rows import pushdown_barrier
from ledgerward.sources.datasets import ENCODED_PATIENTS

RECORD_TYPES = {
    name: dtype for name, dtype in ENCODED_PATIENTS.types.items() if name != "stroke"
}


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse `line` into twelve typed columns and add an `accepted` flag, true if none is null.

    Fields that are missing or not plain decimals become null; extra fields are ignored. Integer
    columns truncate the fractional part, because the database feed writes `54.0` for 54.
    """
    fields = F.split("line", ",", len(RECORD_TYPES) + 1)
    typed_columns = []
    for index, (name, dtype) in enumerate(RECORD_TYPES.items()):
        text = F.get("_fields", index)
        typed_columns.append(
            (
                parse_decimal(text)
                if dtype == "double"
                else parse_integer_part(text, dtype)
            ).alias(name)
        )
    parsed_df = lines.withColumn("_fields", fields).withColumn(
        "_record", pushdown_barrier(F.struct(*typed_columns))
    )
    is_valid = F.expr(
        " AND ".join(f"_record.{name} IS NOT NULL" for name in RECORD_TYPES)
    )
    return parsed_df.select(*lines.columns, "_record.*", is_valid.alias("accepted"))


def format_records(patients: DataFrame) -> DataFrame:
    """Serialize each row to a feed `line` that round-trips. Missing values become empty fields."""

    def format_field(name: str, dtype: str) -> Column:
        value = F.col(name)
        text = (
            plain_decimal(finite_or_null(value))
            if dtype == "double"
            else value.cast("string")
        )
        return F.coalesce(text, F.lit(""))

    fields = [format_field(name, dtype) for name, dtype in RECORD_TYPES.items()]
    return patients.select(F.concat_ws(",", *fields).alias("line"))
