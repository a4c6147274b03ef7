"""Cleaning transformations for the patient register.

BMI is stored as a string and is often missing. Exploration drops those rows, reporting imputes the
mean, and training imputes a random value near the mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import is_decimal, log_scale, parse_decimal
from ledgerward.operators.cleaning import (
    drop_missing,
    encode_categories,
    impute_mean,
    impute_random,
    is_complete,
    standardize,
)
from ledgerward.plans.patients.codebooks import AGE_RANGES, MODEL_CODES
from ledgerward.sources.datasets import ENCODED_PATIENTS

BMI_SEED = 7

# The sample size for this gender is too small to draw conclusions from.
_RARE_GENDER = "Other"

# Skewed features as (output prefix, column, factor), transformed with `factor * ln(value + 10)`.
_LOG_SCALES = [
    ("age", "age", 3),
    ("glucose", "avg_glucose_level", 2),
    ("bmi", "bmi", 2),
]
_LOG_SHIFT = 10


def parse_bmi(register: DataFrame) -> DataFrame:
    """Parse BMI as a number, setting invalid values to null."""
    return register.withColumn("bmi", parse_decimal(_bmi_text(), signed=False))


def drop_rare_gender(register: DataFrame) -> DataFrame:
    """Drop the patients whose gender is `Other` or null."""
    return register.filter(F.col("gender") != _RARE_GENDER)


def drop_incomplete_patients(register: DataFrame) -> DataFrame:
    """Drop patients with missing values or an invalid BMI, and cast BMI to double."""
    complete_rows = drop_missing(register).filter(is_decimal(_bmi_text(), signed=False))
    return complete_rows.withColumn("bmi", F.col("bmi").try_cast("double"))


def complete_patients(register: DataFrame) -> DataFrame:
    """Return complete patient records, excluding gender `Other`. Ages are not rounded."""
    return drop_incomplete_patients(drop_rare_gender(register))


def impute_bmi_with_mean(register: DataFrame) -> DataFrame:
    """Impute missing BMI with the mean, round BMI to one decimal and truncate age to whole years.

    Patients whose gender is `Other` or null are dropped first.
    """
    patients = drop_rare_gender(register).withColumn(
        "_recorded_bmi", _recorded_bmi_in_tenths()
    )
    imputed = _with_rounded_bmi(impute_mean(parse_bmi(patients), "bmi"))
    return imputed.withColumn("age", F.col("age").try_cast("int"))


def impute_bmi_with_random_value(register: DataFrame, seed: int) -> DataFrame:
    """Impute all missing BMIs with a single seeded random value near the mean.

    Imputed rows are flagged in `bmi_filled`. Age is rounded to whole years and BMI to one decimal.
    """
    patients = register.withColumn("_recorded_bmi", _recorded_bmi_in_tenths())
    flagged = parse_bmi(patients).withColumn("bmi_filled", F.isnull("bmi"))
    return _with_rounded_bmi(impute_random(flagged, "bmi", seed)).withColumn(
        "age", F.round("age")
    )


def is_encodable(register: DataFrame) -> Column:
    """Check that all non-BMI values are present and all categories are in `MODEL_CODES`. Never null."""
    condition = is_complete(register, ignoring=["bmi"])
    for name, codes in MODEL_CODES.items():
        condition &= F.col(name).isin(*codes)
    return condition


def prepare_model_patients(register: DataFrame, seed: int) -> DataFrame:
    """Filter to encodable patients and apply `impute_bmi_with_random_value`."""
    return impute_bmi_with_random_value(register.filter(is_encodable(register)), seed)


def get_unencodable_patients(register: DataFrame) -> DataFrame:
    """Return the raw rows that `prepare_model_patients` filters out."""
    return register.filter(~is_encodable(register))


def encode_for_models(patients: DataFrame) -> DataFrame:
    """Encode prepared patients into the training table's columns, followed by `bmi_filled`."""
    encoded = encode_categories(patients, MODEL_CODES)
    binned = encoded.withColumn("age_range", AGE_RANGES.label(F.col("age")))
    return binned.select(*ENCODED_PATIENTS.columns, "bmi_filled")


def log_standardized(patients: DataFrame) -> DataFrame:
    """Log-transform age, glucose and BMI to reduce skew, and add z-scores of the log values."""
    log_columns = [
        log_scale(F.col(column), _LOG_SHIFT, factor).alias(f"{prefix}_log")
        for prefix, column, factor in _LOG_SCALES
    ]
    z_score_names = {f"{prefix}_log": f"{prefix}_z" for prefix, _, _ in _LOG_SCALES}
    return standardize(patients.select("id", *log_columns), z_score_names)


def _bmi_text() -> Column:
    return F.col("bmi").cast("string")


def _recorded_bmi_in_tenths() -> Column:
    """Round the recorded BMI to one decimal place.

    The string is truncated to two decimals first. Further digits cannot affect exact rounding, but
    could change the result once cast to double.
    """
    truncated_bmi = F.regexp_extract(_bmi_text(), r"\A *(\d++(?:\.\d\d?)?)\d* *\z", 1)
    return F.round(F.nullif(truncated_bmi, F.lit("")).try_cast("double"), 1)


def _with_rounded_bmi(imputed: DataFrame) -> DataFrame:
    bmi = F.coalesce("_recorded_bmi", F.round("bmi", 1))
    return imputed.withColumn("bmi", bmi).drop("_recorded_bmi")
