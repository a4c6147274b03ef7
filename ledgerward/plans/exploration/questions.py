"""EDA queries. All but the first three expect the output of `complete_patients`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.functions.categories import Bands, first_match
from ledgerward.functions.numbers import percent
from ledgerward.functions.rows import stack_rows
from ledgerward.operators.cleaning import encode_categories
from ledgerward.operators.correlation import correlation_matrix
from ledgerward.operators.counting import (
    count_by,
    crosstab_shares,
    event_rates,
    pivot_counts,
)
from ledgerward.operators.distributions import density_curve, histogram
from ledgerward.operators.ordering import dense_ranks
from ledgerward.operators.ranking import most_common
from ledgerward.operators.summaries import box_stats, describe, describe_columns
from ledgerward.plans.patients.cleaning import drop_incomplete_patients, parse_bmi
from ledgerward.plans.patients.codebooks import CATEGORICAL_COLUMNS, EXPLORATION_CODES
from ledgerward.session import create_local_df
from ledgerward.sources.datasets import PATIENT_REGISTER

# Upper bound of each life stage, applied to fractional ages. Age 0 and ages over 100 have no stage.
LIFE_STAGES = Bands(
    {
        "infant": 6,
        "child": 12,
        "adolescent": 20,
        "young": 25,
        "adult": 60,
        "senior": 100,
    },
    above=0,
)
ADULT_AGE = 18
DIABETIC_GLUCOSE = 140
OVERWEIGHT_BMI = 25
OBESE_BMI = 30
HISTOGRAM_BINS = 20
CURVE_POINTS = 200

_ATTRIBUTE_COLUMNS = [name for name in PATIENT_REGISTER.columns if name != "id"]


def column_profile(register: DataFrame) -> DataFrame:
    """Profile each raw register column: type, missing and distinct counts, and numeric summary."""
    profile = describe_columns(parse_bmi(register), _ATTRIBUTE_COLUMNS)
    return profile.withColumnRenamed("n", "n_present").drop("q1", "median", "q3")


def category_values(register: DataFrame) -> DataFrame:
    """Count each categorical value in the raw register and flag whether it is in the codebook."""
    category_columns = [(name, F.col(name)) for name in CATEGORICAL_COLUMNS]
    unpivoted = register.select(
        stack_rows(["column_name", "category"], category_columns)
    ).dropna()
    has_code = first_match(
        (F.col("column_name") == name, F.col("category").isin(*codes))
        for name, codes in EXPLORATION_CODES.items()
    )
    return count_by(unpivoted, "column_name", "category").withColumn(
        "has_code", has_code
    )


def category_counts(register: DataFrame) -> DataFrame:
    """Count complete patient records by outcome and value of each categorical and flag column.

    Gender `Other` is kept so that this table shows how rare it is.
    """
    columns = [*CATEGORICAL_COLUMNS, "hypertension", "heart_disease"]
    stack_expr = stack_rows(
        ["column_name", "category"], [(c, F.col(c).cast("string")) for c in columns]
    )
    unpivoted = drop_incomplete_patients(register).select(stack_expr, "stroke")
    return count_by(unpivoted, "column_name", "category", "stroke")


def rank_correlation(patients: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the attributes' dense ranks, including the outcome.

    Dense ranking leaves no gaps after ties, so this is not Spearman correlation. Categories are
    ranked by their `EXPLORATION_CODES` value, and patients with an unmapped category are excluded.
    """
    for name, codes in EXPLORATION_CODES.items():
        patients = patients.filter(F.col(name).isin(*codes))
    ranks = dense_ranks(
        encode_categories(patients, EXPLORATION_CODES), _ATTRIBUTE_COLUMNS
    )
    return correlation_matrix(ranks, _ATTRIBUTE_COLUMNS).drop("n")


def residence_pivot(patients: DataFrame) -> DataFrame:
    """Count patients by residence type, pivoted on outcome."""
    return pivot_counts(
        patients, "residence_type", "stroke", {0: "n_no_stroke", 1: "n_stroke"}
    )


def glucose_histogram(patients: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram of glucose levels for each outcome."""
    return histogram(patients, "avg_glucose_level", ["stroke"], bins)


def glucose_density(patients: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Estimate a smoothed density curve of glucose levels for each outcome."""
    curves = density_curve(patients, "avg_glucose_level", ["stroke"], points)
    return curves.withColumnRenamed("x", "glucose")


def bmi_histogram(patients: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a BMI histogram for stroke patients."""
    return histogram(_filter_stroke_cases(patients), "bmi", ["stroke"], bins).drop(
        "stroke"
    )


def bmi_mode(patients: DataFrame) -> DataFrame:
    """Return the most common BMI among stroke patients."""
    return most_common(_filter_stroke_cases(patients), ["bmi"])


def age_box_by_work(patients: DataFrame) -> DataFrame:
    """Compute box plot statistics of age by work type for stroke patients older than 18."""
    return box_stats(
        _filter_stroke_cases(patients).filter(F.col("age") > ADULT_AGE),
        "age",
        ["work_type"],
    )


def cohort_stroke_rates(patients: DataFrame) -> DataFrame:
    """Compute the stroke rate overall and for eight overlapping risk cohorts.

    A BMI of exactly 25 or 30 is excluded from all BMI cohorts.
    """
    bmi = F.col("bmi")
    is_female = F.col("gender") == "Female"
    cohorts = {
        "all": F.lit(True),
        "hypertension": F.col("hypertension") == 1,
        "heart_disease": F.col("heart_disease") == 1,
        "female": is_female,
        "male": F.col("gender") == "Male",
        "diabetic_women": is_female & (F.col("avg_glucose_level") > DIABETIC_GLUCOSE),
        "bmi_healthy": bmi < OVERWEIGHT_BMI,
        "bmi_overweight": (bmi > OVERWEIGHT_BMI) & (bmi < OBESE_BMI),
        "bmi_obese": bmi > OBESE_BMI,
    }
    return event_rates(patients, _had_stroke(), cohorts).withColumnRenamed(
        "n_events", "n_stroke"
    )


def stroke_case_shares(patients: DataFrame) -> DataFrame:
    """Break down stroke cases by `work_type`, smoking `habit` and, for smokers, gender.

    Percentages are relative to all stroke cases, or to those who smoke for `smoker_gender`. All
    breakdowns come from a single scan. Each case contributes one `work_type` row, so those counts
    sum to the total number of cases.
    """
    is_smoker = F.col("smoking_status") == "smokes"
    habit_conditions = {
        "smokes": is_smoker,
        "ever_smoked": F.col("smoking_status").isin("smokes", "formerly smoked"),
        "high_bmi_smoker": is_smoker & (F.col("bmi") > OVERWEIGHT_BMI),
    }
    breakdowns = [
        ("work_type", F.col("work_type"), 1),
        ("smoker_gender", F.when(is_smoker, F.col("gender")), 1),
        *(
            ("habit", F.when(condition, habit), 1)
            for habit, condition in habit_conditions.items()
        ),
    ]
    unpivoted = _filter_stroke_cases(patients).select(
        stack_rows(["question", "category", "n"], breakdowns)
    )
    zero_count_rows = [("habit", habit, 0) for habit in habit_conditions]
    counts = (
        unpivoted.filter(F.isnotnull("category"))
        .union(
            create_local_df(
                patients.sparkSession,
                zero_count_rows,
                "question string, category string, n int",
            )
        )
        .groupBy("question", "category")
        .agg(F.sum("n").alias("n"))
    )
    question = F.col("question")
    denominator_window = Window.partitionBy(question == "smoker_gender")
    denominator = F.sum(F.when(question != "habit", F.col("n"))).over(
        denominator_window
    )
    return counts.withColumn("pct", percent(F.col("n"), denominator))


def minor_strokes(patients: DataFrame) -> DataFrame:
    """Return the stroke patients younger than 18."""
    return _filter_stroke_cases(patients).filter(F.col("age") < ADULT_AGE)


def gender_crosstabs(patients: DataFrame) -> DataFrame:
    """Cross-tabulate gender against four dimensions for each outcome.

    The dimensions are work type (adults only), smoking status, heart disease and life stage.
    """
    dimensions = {
        "work_type": F.when(F.col("age") >= ADULT_AGE, F.col("work_type")),
        "smoking_status": F.col("smoking_status"),
        "heart_disease": F.col("heart_disease").cast("string"),
        "life_stage": LIFE_STAGES.label(F.col("age")),
    }
    unpivoted = patients.select(
        "stroke", "gender", stack_rows(["dimension", "category"], dimensions.items())
    )
    categorized = unpivoted.filter(F.isnotnull("category"))
    return crosstab_shares(categorized, ["dimension", "stroke"], "gender", "category")


def stroke_age_summary(patients: DataFrame) -> DataFrame:
    """Summarize age by outcome and marital status. A null status marks the outcome's rollup row."""
    status_with_rollup = F.explode(F.array("ever_married", F.lit(None)))
    exploded = patients.withColumn("ever_married", status_with_rollup)
    return describe(exploded, "age", ["stroke", "ever_married"])


def strokes_by_age(patients: DataFrame) -> DataFrame:
    """Count stroke cases by exact age."""
    return count_by(_filter_stroke_cases(patients), "age")


def _had_stroke() -> Column:
    return F.col("stroke") == 1


def _filter_stroke_cases(patients: DataFrame) -> DataFrame:
    return patients.filter(_had_stroke())
