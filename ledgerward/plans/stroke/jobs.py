"""Entry points for the stroke reports.

Jobs that join the demographic and health datasets read both from the data folder `source`, or read
demographics from `source` and health records from `health`. The other jobs read the patient register.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerward.plans.patients import cleaning
from ledgerward.plans.patients.uploads import parse_dataset_records, read_uploads
from ledgerward.plans.stroke import analyses
from ledgerward.sources.datasets import (
    PATIENT_DEMOGRAPHICS,
    PATIENT_HEALTH,
    PATIENT_REGISTER,
    load,
)
from ledgerward.sources.sinks import export_csv, deliver_key_values


def stroke_by_marriage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    health: str | None = None,
) -> DataFrame:
    """Compare the stroke rates of people who have and have not been married."""
    result = analyses.count_outcomes_by_marital_status(
        *_load_demographics_and_health(spark, source, health)
    )
    return export_csv(result, output, "stroke_by_marriage")


def stroke_by_life_stage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    health: str | None = None,
) -> DataFrame:
    """Report the distribution of strokes across five life stages."""
    result = analyses.count_strokes_by_life_stage(
        *_load_demographics_and_health(spark, source, health)
    )
    return export_csv(result, output, "stroke_by_life_stage")


def stroke_age_by_work(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    health: str | None = None,
) -> DataFrame:
    """Compute the mean age of stroke patients per work type."""
    result = analyses.compute_mean_age_by_work_type(
        *_load_demographics_and_health(spark, source, health)
    )
    return deliver_key_values(result, output, "stroke_age_by_work", ["work_type"])


def stroke_low_risk_cases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    health: str | None = None,
) -> DataFrame:
    """Count strokes in adults with no medical risk factors, using the JSON uploads."""
    uploads = read_uploads(spark, source, health)
    risk_factors = [
        "hypertension",
        "heart_disease",
        "avg_glucose_level",
        "smoking_status",
    ]
    result = analyses.count_low_risk_strokes(
        parse_dataset_records(uploads, "demographic", ["id", "age", "work_type"]),
        parse_dataset_records(uploads, "health", ["id", "stroke", *risk_factors]),
    )
    return export_csv(result, output, "stroke_low_risk_cases")


def stroke_age_by_area(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    health: str | None = None,
    areas: Sequence[str] = ("Urban", "Rural"),
) -> DataFrame:
    """Compute the mean age per residence area, outcome and work type, using the JSON uploads."""
    uploads = read_uploads(spark, source, health)
    result = analyses.compute_mean_age_by_area(
        parse_dataset_records(
            uploads, "demographic", ["id", "age", "work_type", "residence_type"]
        ),
        parse_dataset_records(uploads, "health", ["id", "stroke"]),
        areas,
    )
    return export_csv(result, output, "stroke_age_by_area")


def stroke_by_residence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count patients with complete records per residence type and outcome."""
    patients = cleaning.complete_patients(load(spark, source, PATIENT_REGISTER))
    result = analyses.count_outcomes_by_residence(patients)
    return deliver_key_values(
        result, output, "stroke_by_residence", ["residence_type", "stroke"]
    )


def stroke_bmi_classes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare BMI class distributions across outcomes, imputing missing BMI with the mean."""
    patients = cleaning.impute_bmi_with_mean(load(spark, source, PATIENT_REGISTER))
    return export_csv(
        analyses.compute_bmi_class_shares(patients), output, "stroke_bmi_classes"
    )


def stroke_gender_share(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the gender distributions of patients with and without a stroke."""
    patients = cleaning.drop_rare_gender(load(spark, source, PATIENT_REGISTER))
    return export_csv(
        analyses.compute_gender_shares(patients), output, "stroke_gender_share"
    )


def _load_demographics_and_health(
    spark: SparkSession, source: str, health: str | None
) -> tuple[DataFrame, DataFrame]:
    return load(spark, source, PATIENT_DEMOGRAPHICS), load(
        spark, health or source, PATIENT_HEALTH
    )
