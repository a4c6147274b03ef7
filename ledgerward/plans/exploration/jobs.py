"""Entry points for the EDA. `source` is the patient register: CSV, table or data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerward.plans.exploration import questions
from ledgerward.plans.exploration.questions import CURVE_POINTS, HISTOGRAM_BINS
from ledgerward.plans.exploration.report import write_report
from ledgerward.plans.patients.cleaning import complete_patients
from ledgerward.sources.datasets import PATIENT_REGISTER, load
from ledgerward.sources.sinks import export_csv
from ledgerward.workspace import new_scratch_path


def eda_full_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all EDA tables to one directory and return the report's table of contents.

    `output` defaults to a new shared scratch path.
    """
    output = output or new_scratch_path(spark, "exploration")
    return write_report(
        load(spark, source, PATIENT_REGISTER), f"{output}/eda_full_report"
    )


def patients_column_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the completeness and cardinality of each column in the raw register."""
    result = questions.column_profile(load(spark, source, PATIENT_REGISTER))
    return export_csv(result, output, "patients_column_profile")


def patients_category_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the distinct values of each categorical column to catch misspellings before encoding."""
    result = questions.category_values(load(spark, source, PATIENT_REGISTER))
    return export_csv(result, output, "patients_category_values")


def eda_category_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute value counts by outcome for each categorical and flag column."""
    result = questions.category_counts(load(spark, source, PATIENT_REGISTER))
    return export_csv(result, output, "eda_category_counts")


def eda_rank_correlation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute pairwise dense-rank correlations of all attributes, including the outcome."""
    result = questions.rank_correlation(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_rank_correlation")


def eda_residence_pivot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count patients by residence type, pivoted on outcome."""
    result = questions.residence_pivot(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_residence_pivot")


def eda_glucose_histogram(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram of glucose levels for each outcome."""
    result = questions.glucose_histogram(_load_complete_patients(spark, source), bins)
    return export_csv(result, output, "eda_glucose_histogram")


def eda_glucose_density(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate the density of glucose levels for each outcome."""
    result = questions.glucose_density(_load_complete_patients(spark, source), points)
    return export_csv(result, output, "eda_glucose_density")


def eda_bmi_histogram(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a BMI histogram for stroke patients."""
    result = questions.bmi_histogram(_load_complete_patients(spark, source), bins)
    return export_csv(result, output, "eda_bmi_histogram")


def eda_bmi_mode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the most common BMI among stroke patients."""
    return export_csv(
        questions.bmi_mode(_load_complete_patients(spark, source)),
        output,
        "eda_bmi_mode",
    )


def eda_age_box_by_work(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute box plot statistics of age by work type for adult stroke patients."""
    result = questions.age_box_by_work(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_age_box_by_work")


def eda_cohort_stroke_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the stroke rate of each risk cohort with the overall rate."""
    result = questions.cohort_stroke_rates(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_cohort_stroke_rates")


def eda_stroke_case_shares(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Break down stroke cases by work type, smoking habit and, for smokers, gender."""
    result = questions.stroke_case_shares(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_stroke_case_shares")


def eda_minor_strokes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the minors who had a stroke."""
    result = questions.minor_strokes(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_minor_strokes")


def eda_gender_crosstabs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cross-tabulate gender against four dimensions for each outcome."""
    result = questions.gender_crosstabs(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_gender_crosstabs")


def eda_stroke_age_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute age statistics for each outcome, overall and by marital status."""
    result = questions.stroke_age_summary(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_stroke_age_summary")


def eda_strokes_by_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count stroke cases by age."""
    result = questions.strokes_by_age(_load_complete_patients(spark, source))
    return export_csv(result, output, "eda_strokes_by_age")


def _load_complete_patients(spark: SparkSession, source: str) -> DataFrame:
    return complete_patients(load(spark, source, PATIENT_REGISTER))
