"""Validate the lines of a raw sales export and parse them into typed purchases."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import parse_decimal
from ledgerward.functions.rows import pushdown_barrier
from ledgerward.functions.text import split_csv, tidy, unquote
from ledgerward.functions.times import parse_short_time
from ledgerward.plans.sales.purchases import TIME_COLUMNS
from ledgerward.sources.datasets import CARD_SALES

FIELDS = list(CARD_SALES.csv_types)
_PRICE_HEADER = "Price"


def _parse_price(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?\d{1,18}\z"), text.try_cast("bigint"))


# Maps each `problem` code to its parser and the fields it validates, in order of precedence.
_FIELD_VALIDATORS = {
    "price": (_parse_price, ["price"]),
    "time": (parse_short_time, TIME_COLUMNS),
    "coordinate": (parse_decimal, ["latitude", "longitude"]),
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into twelve typed fields and a `problem` code, dropping blanks and headers.

    `problem` is null for valid lines. Otherwise it names the first failed check out of `fields` (wrong
    field count), `price`, `time` and `coordinate`, and all fields are null. Empty fields are valid.
    """
    fields = F.transform(split_csv(F.col("line")), lambda field: tidy(unquote(field)))
    raw_fields = {name: F.get("_fields", index) for index, name in enumerate(FIELDS)}
    records = (
        lines.filter(F.trim("line") != "")
        .withColumn("_fields", pushdown_barrier(fields))
        .filter(~raw_fields["price"].eqNullSafe(_PRICE_HEADER))
    )

    parsed_fields = dict(raw_fields)
    problem = F.when(F.size("_fields") != len(FIELDS), "fields")
    for problem_code, (parse, names) in _FIELD_VALIDATORS.items():
        parsed_fields.update({name: parse(raw_fields[name]) for name in names})
        failures = [F.isnotnull(raw_fields[name]) & F.isnull(name) for name in names]
        problem = problem.when(reduce(operator.or_, failures), problem_code)
    validated_lines = records.withColumns(parsed_fields).withColumn("problem", problem)
    output_fields = [
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in FIELDS
    ]
    return validated_lines.select(*lines.columns, "problem", *output_fields)


def with_status(validated_lines: DataFrame) -> DataFrame:
    """Convert validated lines to sales rows with a `status` of `accepted` or `rejected`.

    Only rejected rows keep their raw `line`. Writing the result partitioned by status produces the
    typed table and the quarantine table in a single pass.
    """
    is_rejected = F.isnotnull("problem")
    return validated_lines.select(
        F.col("line_id").alias("sale_id"),
        *FIELDS,
        "file_name",
        F.when(is_rejected, F.col("line")).alias("line"),
        "problem",
        F.when(is_rejected, "rejected").otherwise("accepted").alias("status"),
    )
