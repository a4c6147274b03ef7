"""Customer profile and churn analyses. Each expects the output of `drop_unknown_customers`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.categories import bucket_start
from ledgerward.functions.numbers import is_finite, whole_mean, integer_divide
from ledgerward.functions.rows import stack_rows
from ledgerward.operators.ranking import most_common, top_one
from ledgerward.plans.bank.preparation import LEFT

# Columns required by these analyses and by `drop_unknown_customers`.
COLUMNS = [
    "attrition_flag",
    "customer_age",
    "gender",
    "education_level",
    "marital_status",
    "income_category",
    "card_category",
    "months_on_book",
    "credit_limit",
    "avg_utilization_ratio",
]

_UTILIZATION_BAND_WIDTH = 10


def top_card_by_gender(customers: DataFrame) -> DataFrame:
    """Return the most common card category for each gender."""
    return most_common(customers, ["card_category"], by=["gender"])


def top_income_by_education(customers: DataFrame) -> DataFrame:
    """Return the most common income category for each education level."""
    return most_common(customers, ["income_category"], by=["education_level"])


def top_profile(customers: DataFrame) -> DataFrame:
    """Return the most common (gender, marital status) pair for each attrition flag.

    Any gender other than `F` is reported as Male.
    """
    profiles = most_common(
        customers, ["gender", "marital_status"], by=["attrition_flag"]
    )
    return profiles.withColumn(
        "gender", F.when(F.col("gender") == "F", "Female").otherwise("Male")
    )


def churn_peak_age(customers: DataFrame) -> DataFrame:
    """Return the top age of churned customers by `count` and by `mean` tenure in whole months."""
    churned = customers.filter(F.col("attrition_flag") == LEFT)
    age_stats = (
        churned.dropna(subset=["customer_age", "months_on_book"])
        .groupBy("customer_age")
        .agg(
            F.count("*").alias("n"),
            whole_mean(F.col("months_on_book")).alias("mean_months"),
        )
    )
    ranking_metrics = [("count", F.col("n")), ("mean", F.col("mean_months"))]
    scored = age_stats.select(stack_rows(["ranked_by", "score"], ranking_metrics), "*")
    return top_one(scored, ["ranked_by"], [-F.col("score"), "customer_age"]).drop(
        "score"
    )


def limit_by_age(customers: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute the integer mean of truncated credit limits per age band, for each band width.

    The input is pre-aggregated by age once, then rolled up into the bands for every width.
    """
    if not widths or min(widths) < 1:
        raise ValueError(f"band widths must be positive: {list(widths)}")
    valid_customers = customers.filter(
        F.isnotnull("customer_age") & is_finite(F.col("credit_limit"))
    )
    age_totals = valid_customers.groupBy("customer_age").agg(
        F.sum(F.col("credit_limit").cast("bigint")).alias("total"),
        F.count("*").alias("n"),
    )
    width = F.col("width")
    age_lo = bucket_start(F.col("customer_age"), width)
    return (
        age_totals.withColumn("width", F.explode(F.lit(sorted(set(widths)))))
        .groupBy(width, age_lo.alias("age_lo"), (age_lo + (width - 1)).alias("age_hi"))
        .agg(integer_divide(F.sum("total"), F.sum("n")).alias("mean_limit"))
    )


def age_by_utilization(customers: DataFrame) -> DataFrame:
    """Compute the integer mean age per 10-percentage-point band of credit utilization."""
    ratio = F.col("avg_utilization_ratio")
    pct_lo = bucket_start((ratio * 100).cast("bigint"), _UTILIZATION_BAND_WIDTH)
    return (
        customers.filter(F.isnotnull("customer_age") & is_finite(ratio))
        .groupBy(
            pct_lo.alias("pct_lo"), (pct_lo + _UTILIZATION_BAND_WIDTH).alias("pct_hi")
        )
        .agg(whole_mean(F.col("customer_age")).alias("mean_age"))
    )
