"""Sales volume and revenue by payment type, location and time.

Every analysis aggregates before ranking, so a skewed country or state key shuffles only a few rows
per task. Null keys form their own group, and purchases are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.text import contains_text
from ledgerward.operators.counting import count_by
from ledgerward.operators.ordering import with_row_index
from ledgerward.operators.ranking import (
    ascending,
    exclude_extremes,
    top_k,
    top_one,
    top_with_ties,
)
from ledgerward.plans.sales.purchases import clean_priced_sales, clean_sales


def count_by_payment(sales: DataFrame) -> DataFrame:
    """Count purchases as `n` per payment type, state and country."""
    keys = ["payment_type", "state", "country"]
    return count_by(clean_sales(sales, *keys), *keys)


def count_by_hour(sales: DataFrame) -> DataFrame:
    """Count purchases as `n` per hour of the day. Rows without a valid timestamp get a null hour."""
    return count_by(
        clean_sales(sales, "transaction_date"), F.hour("transaction_date").alias("hour")
    )


def find_mid_frequency_payments(sales: DataFrame) -> DataFrame:
    """Return the payment types with counts strictly between their country's minimum and maximum."""
    keys = ["country", "payment_type"]
    return exclude_extremes(
        count_by(clean_sales(sales, *keys), *keys), ["country"], "n"
    )


def sum_revenue_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum prices as `revenue`, grouped by `keys`."""
    return _sum_prices(clean_priced_sales(sales, *keys), *keys)


def compute_mean_price_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute the unrounded `mean_price`, grouped by `keys`."""
    return (
        clean_priced_sales(sales, *keys)
        .groupBy(*keys)
        .agg(F.avg("price").alias("mean_price"))
    )


def get_top_payment_by_state(sales: DataFrame) -> DataFrame:
    """Return the payment types with the highest revenue in each state, including ties.

    States are grouped by name only, regardless of country.
    """
    return top_with_ties(
        sum_revenue_by(sales, "state", "payment_type"), ["state"], "revenue"
    )


def get_top_city_by_country(sales: DataFrame) -> DataFrame:
    """Return the city with the highest revenue in each country."""
    return top_one(
        sum_revenue_by(sales, "country", "city"),
        ["country"],
        [-F.col("revenue"), "city"],
    )


def get_cheapest_payment_by_country(sales: DataFrame) -> DataFrame:
    """Return the payment type with the lowest mean price in each country."""
    mean_prices = compute_mean_price_by(sales, "country", "payment_type")
    return top_one(mean_prices, ["country"], ["mean_price", "payment_type"])


def sum_revenue_by_day(sales: DataFrame) -> DataFrame:
    """Sum revenue per day of the month and country, across all months."""
    valid_sales = clean_priced_sales(sales, "transaction_date", "country").dropna(
        subset="transaction_date"
    )
    return _sum_prices(
        valid_sales, F.dayofmonth("transaction_date").alias("day"), "country"
    )


def get_top_country_by_day(sales: DataFrame) -> DataFrame:
    """Return the country with the highest revenue on each day of the month."""
    return top_one(sum_revenue_by_day(sales), ["day"], [-F.col("revenue"), "country"])


def sum_evening_revenue(sales: DataFrame, from_hour: int) -> DataFrame:
    """Sum revenue per country and product from the start of `from_hour` until midnight."""
    purchases = clean_priced_sales(sales, "transaction_date", "country", "product")
    evening_purchases = purchases.filter(F.hour("transaction_date") >= from_hour)
    return _sum_prices(evening_purchases, "country", "product")


def search_country_revenue(sales: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return revenue for countries whose name contains a search term, using one scan for all terms."""
    search_term = F.explode(
        F.lit(list(dict.fromkeys(search_terms))).cast("array<string>")
    )
    candidates = sum_revenue_by(sales, "country").select(
        search_term.alias("needle"), "country", "revenue"
    )
    return candidates.filter(contains_text(F.col("country"), F.col("needle")))


def get_top_purchases(sales: DataFrame, k: int) -> DataFrame:
    """Return the top `k` purchases by price, breaking ties by lowest `sale_id`. Text is not cleaned."""
    priced_sales = sales.filter(F.isnotnull("price")).select(
        "sale_id", "price", "name", "country", "product"
    )
    return top_k(priced_sales, k, [F.desc("price"), F.asc("sale_id")])


def sort_by_time(sales: DataFrame) -> DataFrame:
    """Sort and index all purchases by timestamp, then id. Missing or invalid timestamps sort last."""
    purchases = clean_sales(sales, "sale_id", "transaction_date", "price")
    purchases = purchases.withColumnRenamed("transaction_date", "transaction_time")
    indexed = with_row_index(
        purchases, ascending("transaction_time", "sale_id"), "row_index"
    )
    return indexed.select("sale_id", "row_index", "transaction_time", "price")


def _sum_prices(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    return purchases.groupBy(*keys).agg(F.sum("price").alias("revenue"))
