"""Stroke analyses by marital status, age, work type, residence, BMI and gender.

The demographic and health datasets are inner-joined on `id`: unmatched rows are dropped and duplicate
ids multiply the counts. Matches are counted rather than materialized, so the cost of a hot key is
linear in its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.categories import Bands
from ledgerward.functions.numbers import divide_to_one_decimal
from ledgerward.operators.counting import count_by, count_labels, with_percent
from ledgerward.operators.joins import join_with_match_counts
from ledgerward.operators.ranking import ascending

# Life stages with their inclusive upper age bounds, in whole years.
LIFE_STAGES = Bands(
    {"child": 10, "adolescent": 18, "young": 26, "adult": 59, "senior": math.inf}
)
# BMI classes with their inclusive upper bounds.
BMI_CLASSES = Bands({"under": 18.5, "normal": 25, "overweight": 30, "obese": math.inf})
# Normal blood glucose range in mg/dL, inclusive.
NORMAL_GLUCOSE = (70, 126)
ADULT_AGE = 18

# Chained SQL statements for smoking status by outcome. Both sides are pre-aggregated before the
# join, as in the other analyses.
SMOKING_SHARE_STATEMENTS = {
    "pair_counts": """
        SELECT stroke, smoking_status, sum(people.n * health.n) AS n
        FROM (SELECT id, count(*) AS n FROM patient_demographics GROUP BY id) AS people
        JOIN (SELECT id, stroke, smoking_status, count(*) AS n FROM patient_health GROUP BY ALL)
            AS health USING (id)
        WHERE stroke IS NOT NULL
        GROUP BY stroke, smoking_status
    """,
    "outcome_totals": "SELECT stroke, sum(n) AS total FROM pair_counts GROUP BY stroke",
    "smoking_shares": """
        SELECT stroke, smoking_status, n, total, 100D * n / total AS pct
        FROM pair_counts JOIN outcome_totals USING (stroke)
    """,
}


def count_outcomes_by_marital_status(
    demographics: DataFrame, health: DataFrame
) -> DataFrame:
    """Return the count and percentage of each outcome within each marital status."""
    joined = join_with_match_counts(
        demographics.select("id", "ever_married"), health.select("id", "stroke"), "id"
    )
    return with_percent(
        _count_pairs(joined, "ever_married", "stroke"), ["ever_married"]
    )


def count_strokes_by_life_stage(
    demographics: DataFrame, health: DataFrame
) -> DataFrame:
    """Return the count and percentage of strokes per life stage, including empty stages."""
    binned = demographics.select("id", LIFE_STAGES.label(F.col("age")).alias("stage"))
    joined = join_with_match_counts(
        binned, _filter_stroke_cases(health).select("id"), "id"
    )
    return count_labels(joined, "stage", LIFE_STAGES.labels, weight=F.col("n_matches"))


def compute_mean_age_by_work_type(
    demographics: DataFrame, health: DataFrame
) -> DataFrame:
    """Compute the mean age of stroke patients per work type."""
    age_totals = _sum_ages(
        demographics, ["work_type"], _filter_stroke_cases(health), []
    )
    mean_age = F.try_divide(F.col("years").cast("double"), "n_ages")
    return age_totals.select("work_type", mean_age.alias("mean_age"))


def compute_mean_age_by_area(
    demographics: DataFrame, health: DataFrame, areas: Sequence[str]
) -> DataFrame:
    """Compute the mean age, to one decimal, per residence area, outcome and work type."""
    residents = demographics.withColumnRenamed("residence_type", "area")
    age_totals = _sum_ages(
        residents.filter(F.col("area").isin(*areas)),
        ["area", "work_type"],
        health,
        ["stroke"],
    )
    keys = ["area", "stroke", "work_type"]
    avg_age = divide_to_one_decimal(F.col("years"), F.col("n_ages"))
    return age_totals.select(*keys, avg_age.alias("avg_age")).orderBy(*ascending(*keys))


def count_low_risk_strokes(demographics: DataFrame, health: DataFrame) -> DataFrame:
    """Count strokes in adults with no medical risk factors by work type and smoking status.

    Results are sorted by descending count.
    """
    adults = demographics.filter(F.col("age") >= ADULT_AGE)
    low_risk_cases = _filter_stroke_cases(health).filter(
        (F.col("hypertension") == 0)
        & (F.col("heart_disease") == 0)
        & F.col("avg_glucose_level").between(*NORMAL_GLUCOSE)
    )
    joined = join_with_match_counts(
        adults.select("id", "work_type"),
        low_risk_cases.select("id", "smoking_status"),
        "id",
    )
    keys = ["work_type", "smoking_status"]
    return _count_pairs(joined, *keys).orderBy(F.desc("n"), *ascending(*keys))


def count_outcomes_by_residence(patients: DataFrame) -> DataFrame:
    """Count patients per residence type and outcome."""
    return count_by(patients, "residence_type", "stroke")


def compute_bmi_class_shares(patients: DataFrame) -> DataFrame:
    """Return the count and percentage of each BMI class within each outcome, including empty classes."""
    binned = patients.select(
        "stroke", BMI_CLASSES.label(F.col("bmi")).alias("bmi_class")
    )
    counts = count_labels(
        binned.dropna(subset="stroke"), "bmi_class", BMI_CLASSES.labels, ["stroke"]
    )
    return counts.filter(F.isnotnull("pct"))


def compute_gender_shares(patients: DataFrame) -> DataFrame:
    """Return the count and percentage of each gender within each outcome."""
    counts = count_by(patients.filter(F.isnotnull("stroke")), "stroke", "gender")
    return with_percent(counts, ["stroke"])


def _filter_stroke_cases(health: DataFrame) -> DataFrame:
    return health.filter(F.col("stroke") == 1)


def _count_pairs(joined: DataFrame, *keys: str) -> DataFrame:
    return joined.groupBy(*keys).agg(F.sum("n_matches").alias("n"))


def _sum_ages(
    demographics: DataFrame,
    demographic_keys: Sequence[str],
    health: DataFrame,
    health_keys: Sequence[str],
) -> DataFrame:
    """Compute the exact sum (`years`) and count (`n_ages`) of ages over the joined rows, per group."""
    ages = demographics.groupBy("id", *demographic_keys).agg(
        F.sum("age").alias("years"), F.count("age").alias("n_ages")
    )
    return (
        ages.join(count_by(health, "id", *health_keys), "id")
        .groupBy(*demographic_keys, *health_keys)
        .agg(
            F.sum(F.col("years").cast("decimal(19,0)") * F.col("n")).alias("years"),
            F.sum(F.col("n_ages") * F.col("n")).alias("n_ages"),
        )
    )
