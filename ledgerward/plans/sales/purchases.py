"""Cleaning transformations shared by the sales analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.rows import pushdown_barrier
from ledgerward.functions.text import tidy
from ledgerward.functions.times import parse_short_time

TIME_COLUMNS = ("transaction_date", "account_created", "last_login")


def clean_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, trimming strings, converting blanks to null and parsing timestamps.

    Case and accents are preserved, so spelling variants remain distinct. Invalid timestamps become
    null. Timestamps that are already typed, such as after ingestion, pass through unchanged.
    """
    types = dict(sales.dtypes)

    def clean_column(name: str) -> Column:
        if types[name] != "string":
            return F.col(name)
        if name in TIME_COLUMNS:
            return pushdown_barrier(parse_short_time(F.col(name))).alias(name)
        return tidy(F.col(name)).alias(name)

    return sales.select(*map(clean_column, columns))


def clean_priced_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Apply `clean_sales` to rows with a non-null price and append `price`. Refunds are included."""
    return clean_sales(sales.filter(F.isnotnull("price")), *columns, "price")
