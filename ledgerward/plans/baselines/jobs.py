"""Entry points for the baselines. `source` is encoded patient data: CSV, table or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.functions.rows import stack_rows
from ledgerward.ml.evaluation import (
    CLASSES,
    class_metrics,
    confusion_matrix,
    curve_areas,
    curve_points,
)
from ledgerward.session import create_local_df
from ledgerward.sources.datasets import ENCODED_PATIENTS, load
from ledgerward.sources.sinks import export_csv

RISK_AGE = 60
RISK_MEASURES = ("age", "avg_glucose_level", "bmi")


def classifier_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    from_age: int = RISK_AGE,
) -> DataFrame:
    """Evaluate the baseline that predicts a stroke for every patient aged `from_age` or older."""
    result = class_metrics(
        _predict_by_age(load(spark, source, ENCODED_PATIENTS), from_age)
    )
    return export_csv(result, output, "classifier_metrics")


def classifier_confusion_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    from_age: int = RISK_AGE,
) -> DataFrame:
    """Compute the confusion matrix for the age-threshold baseline."""
    result = confusion_matrix(
        _predict_by_age(load(spark, source, ENCODED_PATIENTS), from_age)
    )
    return export_csv(result, output, "classifier_confusion_matrix")


def classifier_curve_areas(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    measures: Sequence[str] = RISK_MEASURES,
) -> DataFrame:
    """Compute ROC AUC and precision-recall AUC using each measure as a risk score."""
    areas = curve_areas(
        _score_by_measures(load(spark, source, ENCODED_PATIENTS), measures),
        ["score_column"],
    )
    all_measures = create_local_df(spark, zip(measures), "score_column string")
    result = all_measures.join(areas, "score_column", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    return export_csv(result, output, "classifier_curve_areas")


def classifier_curve_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    measures: Sequence[str] = RISK_MEASURES,
) -> DataFrame:
    """Compute the ROC and precision-recall curve points at every threshold of each measure."""
    result = curve_points(
        _score_by_measures(load(spark, source, ENCODED_PATIENTS), measures),
        ["score_column"],
    )
    return export_csv(result, output, "classifier_curve_points")


def _predict_by_age(encoded_patients: DataFrame, from_age: int) -> DataFrame:
    valid_patients = encoded_patients.filter(
        F.col("stroke").isin(*CLASSES) & F.isnotnull("age")
    )
    prediction = (F.col("age") >= from_age).cast("int")
    return valid_patients.select(
        F.col("stroke").alias("label"), prediction.alias("prediction")
    )


def _score_by_measures(
    encoded_patients: DataFrame, measures: Sequence[str]
) -> DataFrame:
    scores = [(name, F.col(name).cast("double")) for name in measures]
    return encoded_patients.select(
        F.col("stroke").alias("label"), stack_rows(["score_column", "score"], scores)
    )
