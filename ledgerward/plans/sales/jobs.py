"""Entry points for the sales analyses. `source` is a sales CSV, a sales table or a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerward.plans.sales import customers, ingest, revenue
from ledgerward.plans.studies import run_study
from ledgerward.sources.datasets import (
    CARD_SALES,
    SALES_EXPORT_LINES,
    CARD_SALES_WITHOUT_ID,
    is_table,
    load,
)
from ledgerward.sources.delimited import read_lines
from ledgerward.sources.sinks import (
    export_csv,
    deliver_key_values,
    write_csv,
    write_table,
)
from ledgerward.workspace import path_exists, new_scratch_path

_NEEDLES = ("united", "aust")


def sales_full_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    needles: Sequence[str] = _NEEDLES,
) -> DataFrame:
    """Ingest a raw sales export and run the seventeen standard analyses on its valid rows.

    `source` is the same as for `sales_csv_ingest`. The report folder holds the typed and quarantined
    `lines` and one subfolder per analysis. If `output` is omitted, it goes in the shared scratch folder.
    """
    folder = f"{output or new_scratch_path(spark, 'report')}/sales_full_report"
    lines = ingest.with_status(_read_validated_lines(spark, source))
    accepted_path = f"{folder}/lines/status=accepted"
    write_table(lines, f"{folder}/lines", partition_by="status")
    if not path_exists(spark, accepted_path):
        write_table(lines.drop("status").limit(0), accepted_path)
    analyses = [
        sales_count_by_payment,
        sales_top_payment_by_state,
        sales_mid_payments,
        sales_newest_account,
        sales_top_city,
        sales_repeat_customers,
        sales_multi_country_names,
        sales_country_most_cities,
        sales_latest_login,
        sales_farthest_customers,
        sales_revenue_by_payment,
        sales_top_country_by_day,
        sales_mean_by_state_payment,
        sales_evening_revenue,
        sales_cheapest_payment,
        sales_count_by_hour,
    ]
    jobs = {**dict.fromkeys(analyses, {}), sales_country_search: {"needles": needles}}
    return run_study(spark, jobs, accepted_path, folder)


def sales_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate a raw sales export line by line, and parse the lines that match the schema.

    `source` is a folder of CSV files or a table of their lines. Valid rows are written to the
    table `sales_csv_ingest/status=accepted`, which the other sales jobs can read. Invalid rows are
    quarantined in `status=rejected`, with their file name, raw text and `problem` code.
    """
    validated_lines = _read_validated_lines(spark, source)
    if output:
        write_table(
            ingest.with_status(validated_lines),
            f"{output}/sales_csv_ingest",
            partition_by="status",
        )
    return validated_lines.select("line_id", "problem", *ingest.FIELDS)


def sales_count_by_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the purchases per payment type, state and country."""
    result = revenue.count_by_payment(load(spark, source, CARD_SALES_WITHOUT_ID))
    keys = ["payment_type", "state", "country"]
    return deliver_key_values(result, output, "sales_count_by_payment", keys)


def sales_count_by_hour(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the purchases in each hour of the day."""
    result = revenue.count_by_hour(load(spark, source, CARD_SALES_WITHOUT_ID))
    return deliver_key_values(result, output, "sales_count_by_hour", ["hour"])


def sales_mid_payments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List each country's payment types, excluding the most and least frequent."""
    result = revenue.find_mid_frequency_payments(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    return deliver_key_values(
        result, output, "sales_mid_payments", ["country", "payment_type"]
    )


def sales_revenue_by_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum revenue per country and payment type."""
    keys = ["country", "payment_type"]
    result = revenue.sum_revenue_by(load(spark, source, CARD_SALES_WITHOUT_ID), *keys)
    return deliver_key_values(result, output, "sales_revenue_by_payment", keys)


def sales_mean_by_state_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the mean price per state and payment type."""
    keys = ["state", "payment_type"]
    result = revenue.compute_mean_price_by(
        load(spark, source, CARD_SALES_WITHOUT_ID), *keys
    )
    return deliver_key_values(result, output, "sales_mean_by_state_payment", keys)


def sales_mean_by_country_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the mean price per country and payment type."""
    keys = ["country", "payment_type"]
    result = revenue.compute_mean_price_by(
        load(spark, source, CARD_SALES_WITHOUT_ID), *keys
    )
    return deliver_key_values(result, output, "sales_mean_by_country_payment", keys)


def sales_top_payment_by_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the payment types with the highest revenue in each state, including ties."""
    result = revenue.get_top_payment_by_state(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    keys = ["state", "payment_type"]
    return deliver_key_values(result, output, "sales_top_payment_by_state", keys)


def sales_top_city(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the city with the highest revenue in each country."""
    result = revenue.get_top_city_by_country(load(spark, source, CARD_SALES_WITHOUT_ID))
    return deliver_key_values(result, output, "sales_top_city", ["country"])


def sales_cheapest_payment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the payment type with the lowest mean price in each country."""
    result = revenue.get_cheapest_payment_by_country(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    return deliver_key_values(result, output, "sales_cheapest_payment", ["country"])


def sales_revenue_by_day(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sum revenue per day of the month and country."""
    result = revenue.sum_revenue_by_day(load(spark, source, CARD_SALES_WITHOUT_ID))
    return deliver_key_values(
        result, output, "sales_revenue_by_day", ["day", "country"]
    )


def sales_top_country_by_day(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the country with the highest revenue on each day of the month."""
    result = revenue.get_top_country_by_day(load(spark, source, CARD_SALES_WITHOUT_ID))
    return deliver_key_values(result, output, "sales_top_country_by_day", ["day"])


def sales_evening_revenue(
    spark: SparkSession, source: str, output: str | None = None, *, from_hour: int = 18
) -> DataFrame:
    """Sum evening revenue per country and product."""
    result = revenue.sum_evening_revenue(
        load(spark, source, CARD_SALES_WITHOUT_ID), from_hour
    )
    return deliver_key_values(
        result, output, "sales_evening_revenue", ["country", "product"]
    )


def sales_country_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    needles: Sequence[str] = _NEEDLES,
) -> DataFrame:
    """Find countries by case-insensitive substring match and report their revenue."""
    result = revenue.search_country_revenue(
        load(spark, source, CARD_SALES_WITHOUT_ID), needles
    )
    return deliver_key_values(
        result, output, "sales_country_search", ["needle", "country"]
    )


def sales_top_purchases(
    spark: SparkSession, source: str, output: str | None = None, *, k: int = 20
) -> DataFrame:
    """List the `k` most expensive purchases."""
    result = revenue.get_top_purchases(load(spark, source, CARD_SALES), k)
    return export_csv(result, output, "sales_top_purchases")


def sales_sorted_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Sort all purchases by time, including late-arriving records, and add a row index.

    Overwrites any previous export. Reading the files in name order preserves the global sort order.
    """
    result = revenue.sort_by_time(load(spark, source, CARD_SALES))
    if output:
        export_rows = (
            result.coalesce(1).sortWithinPartitions("row_index")
            if single_file
            else result
        )
        write_csv(export_rows, f"{output}/sales_sorted_export", mode="overwrite")
    return result


def sales_newest_account(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the customer with the most recently created account in each country."""
    result = customers.get_latest_per_country(
        load(spark, source, CARD_SALES_WITHOUT_ID), "account_created"
    )
    return deliver_key_values(result, output, "sales_newest_account", ["country"])


def sales_latest_login(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the customer with the most recent login in each country."""
    result = customers.get_latest_per_country(
        load(spark, source, CARD_SALES_WITHOUT_ID), "last_login"
    )
    return deliver_key_values(result, output, "sales_latest_login", ["country"])


def sales_repeat_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the accounts with more than one purchase."""
    result = customers.find_repeat_customers(load(spark, source, CARD_SALES_WITHOUT_ID))
    keys = ["name", "country", "account_created"]
    return deliver_key_values(result, output, "sales_repeat_customers", keys)


def sales_multi_country_names(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the customer names that occur in more than one country."""
    result = customers.find_multi_country_names(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    return deliver_key_values(result, output, "sales_multi_country_names", ["name"])


def sales_country_most_cities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the country with customers in the most distinct cities."""
    result = customers.find_country_with_most_cities(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    return deliver_key_values(result, output, "sales_country_most_cities", ["country"])


def sales_farthest_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find a geographically distant pair of customers in each country."""
    result = customers.find_farthest_customers(load(spark, source, CARD_SALES))
    return deliver_key_values(result, output, "sales_farthest_customers", ["country"])


def sales_first_per_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Keep the first purchase of each customer."""
    result = customers.get_first_purchase_per_customer(load(spark, source, CARD_SALES))
    return export_csv(result, output, "sales_first_per_customer")


def sales_name_dictionary(
    spark: SparkSession, source: str, output: str | None = None, *, offset: int = 0
) -> DataFrame:
    """Assign consecutive integer codes to the distinct customer names."""
    result = customers.build_name_dictionary(
        load(spark, source, CARD_SALES_WITHOUT_ID), offset
    )
    return export_csv(result, output, "sales_name_dictionary")


def sales_approx_distinct(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct city and name counts per country without shuffling the values."""
    result = customers.estimate_distinct_counts(
        load(spark, source, CARD_SALES_WITHOUT_ID)
    )
    return export_csv(result, output, "sales_approx_distinct")


def sales_country_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarize each country's sales and customers in one row."""
    result = customers.build_country_report(load(spark, source, CARD_SALES_WITHOUT_ID))
    return export_csv(result, output, "sales_country_report")


def sales_name_city_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group customer names into connected components linked by shared purchase locations."""
    result = customers.find_name_city_components(load(spark, source, CARD_SALES))
    return export_csv(result, output, "sales_name_city_components")


def _read_validated_lines(spark: SparkSession, source: str) -> DataFrame:
    if is_table(spark, source, SALES_EXPORT_LINES):
        return ingest.validate_lines(load(spark, source, SALES_EXPORT_LINES))
    return ingest.validate_lines(read_lines(spark, source))
