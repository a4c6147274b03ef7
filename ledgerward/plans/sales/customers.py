"""Customer and location analyses.

The sales data has no customer id, so each analysis defines its own customer key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import is_finite
from ledgerward.functions.times import descending_time_key
from ledgerward.operators.components import bipartite_components
from ledgerward.operators.counting import count_by, estimate_distinct
from ledgerward.operators.joins import join_null_safe, lookup_join
from ledgerward.operators.ordering import dense_index
from ledgerward.operators.ranking import first_per_key, top_one
from ledgerward.operators.spatial import find_distant_pair
from ledgerward.plans.sales.purchases import clean_sales

_CUSTOMER_KEY = ["country", "name", "city"]
_LOCATION_KEY = ["country", "city"]


def get_latest_per_country(sales: DataFrame, time_column: str) -> DataFrame:
    """Return the latest valid `time_column` value per country, with the name on that purchase."""
    valid_sales = clean_sales(sales, "country", "name", time_column).dropna(
        subset=time_column
    )
    return top_one(
        valid_sales, ["country"], [descending_time_key(F.col(time_column)), "name"]
    )


def count_purchases_per_account(sales: DataFrame) -> DataFrame:
    """Count purchases as `n` per account, keyed by name, country and a valid creation timestamp."""
    account_key = ["name", "country", "account_created"]
    return count_by(
        clean_sales(sales, *account_key).dropna(subset="account_created"), *account_key
    )


def find_repeat_customers(sales: DataFrame) -> DataFrame:
    """Return the accounts with more than one purchase."""
    return count_purchases_per_account(sales).filter(F.col("n") > 1)


def find_multi_country_names(sales: DataFrame) -> DataFrame:
    """Return the names that occur in more than one country, with their distinct country counts."""
    name_countries = clean_sales(sales, "name", "country").dropna()
    country_counts = name_countries.groupBy("name").agg(
        F.count_distinct("country").alias("n_countries")
    )
    return country_counts.filter(F.col("n_countries") > 1)


def find_country_with_most_cities(sales: DataFrame) -> DataFrame:
    """Return the country with the most distinct cities, breaking ties by country name."""
    locations = clean_sales(sales, *_LOCATION_KEY).dropna()
    city_counts = locations.groupBy("country").agg(
        F.count_distinct("city").alias("n_cities")
    )
    return city_counts.orderBy(F.desc("n_cities"), "country").limit(1)


def get_first_purchase_per_customer(sales: DataFrame) -> DataFrame:
    """Deduplicate purchases by country, name and city, keeping the first in load order."""
    purchases = clean_sales(
        sales, *_CUSTOMER_KEY, "sale_id", "price", "latitude", "longitude"
    )
    return first_per_key(purchases, _CUSTOMER_KEY, "sale_id")


def find_farthest_customers(sales: DataFrame) -> DataFrame:
    """Find a distant pair of customers in each country, using planar distance in degrees.

    Customers are keyed by name and city, and located at their first purchase with valid coordinates.
    """
    geolocated_sales = sales.filter(
        is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    )
    customers = get_first_purchase_per_customer(geolocated_sales)
    return find_distant_pair(
        customers, ["country"], ["name", "city"], "latitude", "longitude"
    )


def build_name_dictionary(sales: DataFrame, offset: int) -> DataFrame:
    """Assign consecutive codes, starting at `offset`, to the distinct names in code point order."""
    return dense_index(clean_sales(sales, "name"), "name", "name_code", offset)


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Count purchases per country, with approximate distinct counts of cities and names."""
    return (
        clean_sales(sales, *_CUSTOMER_KEY)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_sales"),
            estimate_distinct("city").alias("approx_cities"),
            estimate_distinct("name").alias("approx_names"),
        )
    )


def build_country_report(sales: DataFrame) -> DataFrame:
    """Summarize sales volume, revenue, cities, accounts, top city and latest login per country.

    Purchases are pre-aggregated by city and by account to avoid skew from large countries. Only
    one row per country and task is then shuffled by country.
    """
    city_stats = (
        clean_sales(sales, *_LOCATION_KEY, "price", "last_login")
        .groupBy(*_LOCATION_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("revenue"),
            F.max("last_login").alias("last_login"),
        )
    )
    revenue = F.col("revenue")
    city_sort_key = F.when(
        F.isnotnull(revenue), F.struct(-revenue, F.isnull("city"), "city")
    )
    country_stats = city_stats.groupBy("country").agg(
        F.sum("n").alias("n_sales"),
        F.zeroifnull(F.sum(revenue)).alias("revenue"),
        F.count("city").alias("n_cities"),
        F.min_by("city", city_sort_key).alias("top_city"),
        F.max("last_login").alias("latest_login"),
    )
    account_counts = (
        count_purchases_per_account(sales)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if(F.col("n") > 1).alias("n_repeating"),
        )
    )
    return join_null_safe(country_stats, account_counts, ["country"], "left").select(
        "country",
        "n_sales",
        "revenue",
        "n_cities",
        F.zeroifnull("n_accounts").alias("n_customers"),
        F.zeroifnull("n_repeating").alias("n_repeat_customers"),
        "top_city",
        "latest_login",
    )


def find_name_city_components(sales: DataFrame) -> DataFrame:
    """Find each name's connected component in the bipartite graph of names and purchase locations.

    Each component is identified by its lowest `sale_id` and includes its name and location counts.
    """
    location_id = F.concat_ws(":", F.length("country"), "country", "city")
    edges = (
        clean_sales(sales, "sale_id", "name", *_LOCATION_KEY)
        .dropna()
        .withColumn("place", location_id)
    )
    vertices = bipartite_components(edges, "name", "place", "sale_id")
    component_sizes = vertices.groupBy("component").agg(
        F.count("name").alias("n_names"), F.count("place").alias("n_places")
    )
    names = vertices.filter(F.isnotnull("name")).select("name", "component")
    return lookup_join(names, component_sizes, ["component"])
