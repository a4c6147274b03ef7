"""The full EDA report, written as a directory of CSV tables."""

from pyspark.sql import DataFrame

from ledgerward.operators.cleaning import encode_categories
from ledgerward.plans.exploration import questions
from ledgerward.plans.patients.cleaning import complete_patients, log_standardized
from ledgerward.plans.patients.codebooks import EXPLORATION_CODES
from ledgerward.session import map_concurrently, create_local_df
from ledgerward.sources.delimited import read_export
from ledgerward.sources.sinks import write_csv

_MAX_CONCURRENT_TABLES = 6
_PATIENT_LEVEL_TABLES = ("clean_patients", "coded_patients", "scaled_measures")

_REGISTER_TABLE_BUILDERS = {
    "column_profile": questions.column_profile,
    "category_values": questions.category_values,
    "category_counts": questions.category_counts,
    "clean_patients": complete_patients,
}
_COMPLETE_PATIENT_TABLE_BUILDERS = {
    "rank_correlation": questions.rank_correlation,
    "coded_patients": lambda patients: encode_categories(patients, EXPLORATION_CODES),
    "scaled_measures": log_standardized,
    "residence_pivot": questions.residence_pivot,
    "glucose_histogram": questions.glucose_histogram,
    "glucose_density": questions.glucose_density,
    "age_box_by_work": questions.age_box_by_work,
    "cohort_stroke_rates": questions.cohort_stroke_rates,
    "bmi_histogram": questions.bmi_histogram,
    "bmi_mode": questions.bmi_mode,
    "minor_strokes": questions.minor_strokes,
    "gender_crosstabs": questions.gender_crosstabs,
    "stroke_case_shares": questions.stroke_case_shares,
    "stroke_age_summary": questions.stroke_age_summary,
    "strokes_by_age": questions.strokes_by_age,
}

# Report sections mapped to their tables: the overview first, then the analysis questions.
OVERVIEW_SECTIONS = {
    "Profile of the raw register": [
        "column_profile",
        "category_values",
        "category_counts",
    ],
    "Exports of the complete patients": [
        "clean_patients",
        "coded_patients",
        "scaled_measures",
    ],
    "Correlation of all attributes": ["rank_correlation"],
}
QUESTION_SECTIONS = {
    "Do town and country differ in strokes?": ["residence_pivot"],
    "Does glucose differ between the outcomes?": [
        "glucose_histogram",
        "glucose_density",
    ],
    "Of which gender are the smokers who had a stroke?": ["stroke_case_shares"],
    "How old are adult stroke patients in each type of work?": ["age_box_by_work"],
    "How often do diabetic women have a stroke?": ["cohort_stroke_rates"],
    "What is the stroke rate with hypertension?": ["cohort_stroke_rates"],
    "What is the stroke rate with heart disease?": ["cohort_stroke_rates"],
    "Which BMI is typical of stroke patients?": ["bmi_mode", "bmi_histogram"],
    "Does the stroke rate rise with weight?": ["cohort_stroke_rates"],
    "Do women and men have the same stroke rate?": ["cohort_stroke_rates"],
    "Do minors have strokes?": ["minor_strokes"],
    "How do the genders differ in work?": ["gender_crosstabs"],
    "How do the genders differ in smoking?": ["gender_crosstabs"],
    "How do the genders differ in heart disease?": ["gender_crosstabs"],
    "How do the genders differ in stage of life?": ["gender_crosstabs"],
    "What work do stroke patients do?": ["stroke_case_shares"],
    "How does marriage relate to strokes and age?": ["stroke_age_summary"],
    "At which ages do strokes occur?": ["strokes_by_age", "stroke_age_summary"],
    "How many stroke patients smoke, or once did?": ["stroke_case_shares"],
    "How many stroke patients are overweight smokers?": ["stroke_case_shares"],
}


def write_report(register: DataFrame, folder: str) -> DataFrame:
    """Write all tables and a `contents` index mapping topics to tables, and return the index.

    Tables are built concurrently, and each scans the register independently. A columnar scan with
    predicate pushdown is cheaper than persisting a cleaned copy of a very large table.
    """
    spark = register.sparkSession
    patients = complete_patients(register)
    builders = {**_COMPLETE_PATIENT_TABLE_BUILDERS, **_REGISTER_TABLE_BUILDERS}
    n_patients = patients.count()

    def write_and_count(table_name: str) -> tuple[str, int]:
        table = builders[table_name](
            register if table_name in _REGISTER_TABLE_BUILDERS else patients
        )
        write_csv(table, f"{folder}/{table_name}")
        if table_name in _PATIENT_LEVEL_TABLES:
            return table_name, n_patients
        return (
            table_name,
            read_export(spark, f"{folder}/{table_name}", table.schema).count(),
        )

    row_counts = dict(
        map_concurrently(spark, write_and_count, builders, _MAX_CONCURRENT_TABLES)
    )
    question_numbers = {
        question: number for number, question in enumerate(QUESTION_SECTIONS, start=1)
    }
    entries = [
        (question_numbers.get(topic), topic, table_name, row_counts[table_name])
        for topic, table_names in {**OVERVIEW_SECTIONS, **QUESTION_SECTIONS}.items()
        for table_name in table_names
    ]
    schema = "question_no int, topic string, table_name string, n_rows bigint"
    contents = create_local_df(spark, entries, schema)
    write_csv(contents, f"{folder}/contents", single_file=True)
    return contents
