"""CSV readers for declared positional schemas, lossless exports and inferred schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerward.functions.numbers import parse_integer_part
from ledgerward.functions.text import split_csv
from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import running_totals
from ledgerward.session import to_ddl_schema, create_local_df
from ledgerward.workspace import truncate_lineage

MULTILINE_CONF_KEY = "spark.ledgerward.csvLineBreaks"

# RFC 4180 quoting: a quote inside a quoted field is doubled.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Spark type for each inferred kind, ordered from narrowest to widest.
SPARK_TYPE_BY_KIND = {"integer": "bigint", "decimal": "double", "text": "string"}
_INTEGER_PATTERN = r"\A[-+]?\d++\z"
_NUMBER_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"

# With a `nullValue` that never occurs in the data, an empty field is null but a quoted one is not.
_SENTINEL_TEXT = "\uffff"


def read_delimited(
    spark: SparkSession, path: str, column_types: Mapping[str, str], n_optional: int = 0
) -> DataFrame:
    """Read records into typed columns, by position. The last `n_optional` fields may be absent.

    Any record with another field count fails the read with an error that names the file. Header
    lines are dropped, so a file may have any number of them. A line is a header if the first
    numeric column after the leading column contains its own name. Unparseable numbers become null,
    and integer columns drop the fractional part of values such as `54.0`.

    Quoted fields may contain line breaks, so each file is read by one task. If none do, disable
    `spark.ledgerward.csvLineBreaks` to make large files splittable; multiline records then fail.
    """
    string_schema = to_ddl_schema(dict.fromkeys([*column_types, "_misfit"], "string"))
    # Spark validates a record's field count against the schema only when column pruning is off.
    reader = spark.read.schema(string_schema).options(
        **CSV_DIALECT, columnPruning=False
    )
    raw_df = reader.csv(
        path,
        nullValue=_SENTINEL_TEXT,
        multiLine=_is_multiline_enabled(spark),
        columnNameOfCorruptRecord="_misfit",
    )
    header_check_column = next(
        name for name in list(column_types)[1:] if column_types[name] != "string"
    )
    error_message = _record_error(list(column_types), n_optional)
    raise_error = F.raise_error(
        F.concat("_metadata.file_path", F.lit(" has a record with "), error_message)
    )
    is_data_row = ~F.lower(F.trim(header_check_column)).eqNullSafe(header_check_column)
    records_df = raw_df.filter(
        F.when(F.col("_misfit").rlike(r"\A\s*\z"), False)
        .when(F.isnull(error_message), is_data_row)
        .otherwise(raise_error)
    )
    # The generator blocks predicate pushdown, so later filters cannot drop a bad record before validation.
    validated_df = records_df.select(F.inline(F.array(F.struct(*column_types))))
    return validated_df.select(
        *(
            _cast_field(F.col(name), data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `line`, numbered in file order."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    return add_file_order_index(lines_df, "line_id")


def add_file_order_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index to rows read directly from files, ordered by file path and position.

    Spark reads the largest files first, so the rows are materialized in scan order and a per-block
    offset is then added to their ids. This avoids shuffling the rows.
    """
    file_block = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = truncate_lineage(
        df.withColumns(
            {"_block": file_block, "_place": F.monotonically_increasing_id()}
        )
    )
    block_stats_df = indexed_df.groupBy("_block").agg(
        F.count("*").alias("n"), F.max("_place").alias("last")
    )
    cumulative_df = running_totals(block_stats_df, [], [F.asc("_block")], ["n"])
    offsets_df = cumulative_df.select(
        "_block", (F.col("n_so_far") - 1 - F.col("last")).alias("_shift")
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_block"])
    return joined_df.select(
        (F.col("_place") + F.col("_shift")).alias(name), *df.columns
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output losslessly, preserving empty strings and line breaks."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, header=True, multiLine=True, nullValue=_SENTINEL_TEXT)


def read_csv(
    spark: SparkSession, path: str, infer: bool = True, null_text: str = ""
) -> DataFrame:
    """Read CSV that has a header but no declared schema. If `infer` is false, all columns are strings.

    Empty fields and `null_text` are read as null. Line breaks are handled as in `read_delimited`.
    """
    reader = spark.read.options(**CSV_DIALECT, emptyValue=null_text)
    raw_df = reader.csv(
        path, header=True, multiLine=_is_multiline_enabled(spark), nullValue=null_text
    )
    return cast_inferred_types(raw_df, infer_column_types(raw_df)) if infer else raw_df


def cast_inferred_types(df: DataFrame, inferred_types_df: DataFrame) -> DataFrame:
    """Cast string columns to the types inferred by `infer_column_types`."""
    column_types = {
        row.column_name: SPARK_TYPE_BY_KIND[row.kind]
        for row in inferred_types_df.collect()
    }
    return df.select(
        *(_quoted_column(name).cast(column_types[name]) for name in df.columns)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest `kind` that fits all values of each string column, and count its nulls.

    Spark's schema inference would also detect dates and booleans, and would treat `NaN` or `1d` as
    numeric. This computes both the types and the counts in a single pass.
    """
    field = F.col("field")
    type_rank = (
        F.when(field.rlike(_INTEGER_PATTERN) & F.isnotnull(field.try_cast("bigint")), 0)
        .when(field.rlike(_NUMBER_PATTERN), 1)
        .when(F.isnotnull(field), 2)
    )
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(_quoted_column, df.columns))).alias(
            "ordinal", "field"
        )
    )
    column_stats_df = unpivoted_df.groupBy("ordinal").agg(
        F.max(type_rank).alias("width"),
        F.count_if(F.isnull(field)).alias("n_null"),
        F.count(field).alias("n_present"),
    )
    header_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "ordinal int, name string"
    )
    return header_df.join(column_stats_df, "ordinal", "left").select(
        F.col("name").alias("column_name"),
        "ordinal",
        F.coalesce(
            F.get(F.lit(list(SPARK_TYPE_BY_KIND)), "width"), F.lit("text")
        ).alias("kind"),
        F.zeroifnull("n_null").alias("n_null"),
        F.zeroifnull("n_present").alias("n_present"),
    )


def _is_multiline_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(MULTILINE_CONF_KEY, "true").lower() == "true"


def _record_error(columns: Sequence[str], n_optional: int) -> Column:
    """Return a record's error message, or null. `_misfit` holds its raw text on a field count mismatch."""
    n_fields = F.size(split_csv(F.col("_misfit")))
    is_valid_count = n_fields.between(len(columns) - n_optional, len(columns))
    # An unclosed quote in the last field consumes the following records without changing the field count.
    has_unclosed_quote = F.col(columns[-1]).rlike(
        rf"\n(?:[^,\n]*+,){{{len(columns) - n_optional - 1}}}"
    )
    count_error = F.format_string(f"%d fields instead of {len(columns)}", n_fields)
    return F.when(F.isnotnull("_misfit") & ~is_valid_count, count_error).when(
        has_unclosed_quote, "an unclosed quote"
    )


def _cast_field(field: Column, data_type: str) -> Column:
    return (
        parse_integer_part(field, data_type)
        if data_type in ("int", "bigint")
        else field.try_cast(data_type)
    )


def _quoted_column(name: str) -> Column:
    """Return a quoted column reference, since header names may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
