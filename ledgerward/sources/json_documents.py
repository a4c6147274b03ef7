"""Read multi-line JSON documents into strictly typed records.

Spark's JSON reader is lenient: it coerces numbers to strings, keeps the leading records of a
truncated file, and ignores trailing content. This module parses every value as a string, after
marking JSON strings so that `"5"` remains distinct from `5`. That allows strict validation
without leaving the JVM.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.functions.rows import pushdown_barrier
from ledgerward.session import create_local_df

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL_KEY = "ledgerward_end_of_body"
_STRING_MARKER_REPLACEMENTS = [(r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in `folder` as one row, with its `path` and its full text as `body`."""
    files_df = spark.read.text(folder, wholetext=True)
    documents_df = files_df.select(
        F.input_file_name().alias("path"), F.col("value").alias("body")
    )
    # Scans skip empty files, so recover them by anti-joining the file listing with the scanned paths.
    listed_df = create_local_df(
        spark,
        [(path, "") for path in files_df.inputFiles()],
        "path string, body string",
    )
    scanned_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(F.input_file_name().alias("path"))
    )
    return documents_df.union(listed_df.join(scanned_df, "path", "left_anti"))


def parse_documents(
    documents_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Explode each `body` into records with `record_no`, `malformed` and the typed columns.

    A well-formed body is one array of objects, or one object. Any other body yields a single row
    flagged as `malformed`. Within a record, missing values and values of the wrong JSON type become
    null: a quoted number is not a valid number, and `5.0` is not a valid integer.
    """
    passthrough_columns = [name for name in documents_df.columns if name != "body"]
    parsed_df = documents_df.select(
        *passthrough_columns,
        pushdown_barrier(_parse_body(F.col("body"), column_types)).alias("_parsed"),
    )
    flagged_df = parsed_df.withColumn("malformed", ~_is_well_formed(F.col("_parsed")))
    placeholder = F.array(F.lit(None))
    records = F.when(F.col("malformed"), placeholder).otherwise(
        F.get("_parsed.bodies", 0)
    )
    exploded_df = flagged_df.select(
        *passthrough_columns,
        "malformed",
        F.posexplode(records).alias("record_no", "_record"),
    )
    typed_columns = [
        _cast_strictly(F.col("_record")[f" {name}"], data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return exploded_df.select(
        *passthrough_columns, "record_no", "malformed", *typed_columns
    )


def find_malformed_documents(documents_df: DataFrame) -> DataFrame:
    """Return the documents that `parse_documents` flags as malformed, including their raw `body`."""
    parsed_df = documents_df.withColumn(
        "_parsed", pushdown_barrier(_parse_body(F.col("body"), keys=()))
    )
    return parsed_df.filter(~_is_well_formed(F.col("_parsed"))).drop("_parsed")


def _parse_body(body: Column, keys: Iterable[str]) -> Column:
    """Parse the body as the first of two array elements, the second being an end sentinel.

    Trailing content then either causes a syntax error or displaces the sentinel. A single
    object is wrapped in an array first, so that both forms yield an array of records.
    """
    is_single_object = body.rlike(r"\A\s*\{")
    wrapped_json = F.concat(
        F.when(is_single_object, '{"lone":true,"bodies":[[').otherwise(
            '{"lone":false,"bodies":['
        ),
        _mark_strings(body),
        F.when(is_single_object, "]").otherwise(""),
        F.lit(f',[{{"{_END_SENTINEL_KEY}":true}}]]}}'),
    )
    record_fields = ", ".join(
        [*(f"` {name}`: string" for name in keys), f"{_END_SENTINEL_KEY}: boolean"]
    )
    schema = f"lone boolean, bodies array<array<struct<{record_fields}>>>, error string"
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _is_well_formed(parsed: Column) -> Column:
    records = F.get(parsed["bodies"], 0)
    sentinel = F.get(F.get(parsed["bodies"], 1), 0)
    is_valid = (
        F.isnull(parsed["error"])
        & sentinel[_END_SENTINEL_KEY]
        & (~parsed["lone"] | (F.size(records) == 1))
        & F.forall(records, F.isnotnull)
    )
    return is_valid.eqNullSafe(True)


def _mark_strings(body: Column) -> Column:
    """Prefix every JSON string, including keys, with a space.

    Once escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote delimits
    a string. A space after an opening quote is part of the string; after a closing quote it is ignored.
    """
    for search, replacement in _STRING_MARKER_REPLACEMENTS:
        body = F.replace(body, F.lit(search), F.lit(replacement))
    return body


def _cast_strictly(value: Column, data_type: str) -> Column:
    """Cast a marked value to `data_type`, returning null if its JSON type does not match."""
    is_string = value.startswith(" ")
    if data_type == "string":
        return F.when(is_string, F.substr(value, F.lit(2)))
    return F.when(~is_string, value.try_cast(data_type))
