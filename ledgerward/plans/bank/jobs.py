"""Entry points for the bank analyses. `source` is a bank CSV, a bank table or a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerward.operators.correlation import correlation_matrix
from ledgerward.operators.summaries import (
    STATISTICS,
    describe_columns,
    estimate_quartiles,
)
from ledgerward.plans.bank import analyses, preparation
from ledgerward.plans.studies import as_source, run_study
from ledgerward.session import map_concurrently
from ledgerward.sources.datasets import BANK_CUSTOMERS, load
from ledgerward.sources.sinks import export_csv, deliver_key_values
from ledgerward.workspace import cached, new_scratch_path

_BAND_WIDTHS = (5, 10)


def bank_full_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    widths: Sequence[int] = _BAND_WIDTHS,
) -> DataFrame:
    """Profile, clean, encode and export customers, then run the six analyses on the clean export.

    Each step writes to its own subdirectory. `output` defaults to a new shared scratch path.
    Both exports use the same row index, and all analyses reuse one cached read of the clean export.
    """
    report_dir = f"{output or new_scratch_path(spark, 'report')}/bank_full_report"
    prep_jobs = [bank_describe, bank_clean]
    _, cleaned = map_concurrently(
        spark, lambda job: job(spark, source, report_dir), prep_jobs, len(prep_jobs)
    )
    with as_source(cleaned) as indexed_source:
        bank_encode(spark, indexed_source, report_dir)
    analysis_jobs = {
        bank_top_card_by_gender: {},
        bank_top_income_by_education: {},
        bank_churn_peak_age: {},
        bank_top_profile: {},
        bank_limit_by_age: {"widths": widths},
        bank_age_by_utilization: {},
    }
    clean_export = load(spark, f"{report_dir}/bank_clean", BANK_CUSTOMERS)
    with cached(clean_export.select(*analyses.COLUMNS)) as customers, as_source(
        customers
    ) as cached_source:
        # Materialize the cache first, or each concurrent analysis would reparse the uncached files.
        customers.count()
        return run_study(spark, analysis_jobs, cached_source, report_dir)


def bank_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop customers with unknown categories and replace the client number with a row index."""
    result = preparation.clean_customers(load(spark, source, BANK_CUSTOMERS))
    return export_csv(result, output, "bank_clean")


def bank_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the customer data and encode its six categorical columns as integers."""
    result = preparation.encode_customers(load(spark, source, BANK_CUSTOMERS))
    return export_csv(result, output, "bank_encode")


def bank_describe(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count missing values per column of the raw export and summarize the numeric columns."""
    profile = describe_columns(
        load(spark, source, BANK_CUSTOMERS), preparation.ATTRIBUTES
    )
    result = profile.select(
        "column_name", "n", profile.n_missing.alias("n_null"), *STATISTICS
    )
    return export_csv(result, output, "bank_describe")


def bank_approx_quartiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quartiles of each numeric column for churned and retained customers."""
    customers = load(spark, source, BANK_CUSTOMERS)
    result = estimate_quartiles(
        customers, preparation.MEASURES, ["attrition_flag"], rank_error
    )
    return export_csv(result, output, "bank_approx_quartiles")


def bank_correlation_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete rows."""
    result = correlation_matrix(
        load(spark, source, BANK_CUSTOMERS), preparation.MEASURES
    )
    return export_csv(result, output, "bank_correlation_matrix")


def bank_top_card_by_gender(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the most common card category for each gender."""
    result = analyses.top_card_by_gender(_load_known_customers(spark, source))
    return deliver_key_values(result, output, "bank_top_card_by_gender", ["gender"])


def bank_top_income_by_education(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the most common income category for each education level."""
    result = analyses.top_income_by_education(_load_known_customers(spark, source))
    return deliver_key_values(
        result, output, "bank_top_income_by_education", ["education_level"]
    )


def bank_top_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the most common (gender, marital status) pair for churned and retained customers."""
    result = analyses.top_profile(_load_known_customers(spark, source))
    return deliver_key_values(result, output, "bank_top_profile", ["attrition_flag"])


def bank_churn_peak_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the ages with the highest churn count and the longest mean tenure before churn."""
    result = analyses.churn_peak_age(_load_known_customers(spark, source))
    return deliver_key_values(result, output, "bank_churn_peak_age", ["ranked_by"])


def bank_limit_by_age(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    widths: Sequence[int] = _BAND_WIDTHS,
) -> DataFrame:
    """Compute the mean credit limit per age band, for each band width."""
    result = analyses.limit_by_age(_load_known_customers(spark, source), widths)
    return deliver_key_values(
        result, output, "bank_limit_by_age", ["width", "age_lo", "age_hi"]
    )


def bank_age_by_utilization(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the mean customer age per credit utilization band."""
    result = analyses.age_by_utilization(_load_known_customers(spark, source))
    return deliver_key_values(
        result, output, "bank_age_by_utilization", ["pct_lo", "pct_hi"]
    )


def _load_known_customers(spark: SparkSession, source: str) -> DataFrame:
    return preparation.drop_unknown_customers(load(spark, source, BANK_CUSTOMERS))
