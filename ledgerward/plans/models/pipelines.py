"""Training data preparation and ML pipelines for the stroke classifiers."""

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.ml.classifiers import boosted_trees, linear_svm, random_forest
from ledgerward.ml.evaluation import CLASSES
from ledgerward.ml.features import OneHotFeatures, build_assembler
from ledgerward.ml.training import Examples, split_examples
from ledgerward.operators.cleaning import drop_missing
from ledgerward.plans.patients.cleaning import (
    drop_rare_gender,
    impute_bmi_with_random_value,
)
from ledgerward.plans.patients.codebooks import FEATURE_COLUMNS
from ledgerward.sources.datasets import PATIENT_REGISTER

SPLIT_SEED = 5043
TREE_SPLIT_SEED = 50111

_REGISTER_ATTRIBUTES = [
    name for name in PATIENT_REGISTER.columns if name not in ("id", "stroke")
]


def filter_valid_examinations(encoded_patients: DataFrame) -> DataFrame:
    """Return encoded rows with no missing values and a label of 0 or 1. Duplicates are kept."""
    return drop_missing(encoded_patients).filter(F.col("stroke").isin(*CLASSES))


def split_encoded_examples(
    encoded_patients: DataFrame, seed: int, num_partitions: int | None = None
) -> Examples:
    """Split the valid examinations into training and test sets."""
    return split_examples(
        filter_valid_examinations(encoded_patients),
        "stroke",
        seed,
        partitions=num_partitions,
    )


def split_register_examples(
    register: DataFrame, seed: int, num_partitions: int | None = None
) -> Examples:
    """Impute BMI and split the register into training and test sets, keeping string categories."""
    labelled = drop_rare_gender(register).filter(F.col("stroke").isin(*CLASSES))
    imputed = impute_bmi_with_random_value(
        drop_missing(labelled, ignoring=["bmi"]), seed
    )
    # With fewer than two observed values, BMI cannot be imputed and has no signal, so fill with 0.
    return split_examples(
        imputed.drop("bmi_filled").fillna(0.0, "bmi"),
        "stroke",
        seed,
        "id",
        num_partitions,
    )


def build_encoded_pipeline(classifier: Estimator) -> Pipeline:
    """Build a classifier pipeline on the 11 encoded features. Callers must filter invalid rows."""
    return Pipeline(
        stages=[build_assembler(FEATURE_COLUMNS, invalid="keep"), classifier]
    )


def build_one_hot_features(interaction: bool) -> OneHotFeatures:
    """Build the one-hot feature stage for all register attributes.

    If `interaction` is set, add the interaction between work type and hypertension.
    """
    return OneHotFeatures(
        _REGISTER_ATTRIBUTES, ("work_type", "hypertension") if interaction else ()
    )


def build_svm_pipeline(**params) -> Pipeline:
    """Build a linear SVM pipeline on the encoded features."""
    return build_encoded_pipeline(linear_svm(**params))


def build_random_forest_pipeline(**params) -> Pipeline:
    """Build a random forest pipeline on the encoded features."""
    return build_encoded_pipeline(random_forest(**params))


def build_one_hot_gbt_pipeline(interaction: bool = False, **params) -> Pipeline:
    """Build a gradient-boosted tree pipeline on the register attributes with one-hot encoding."""
    return Pipeline(
        stages=[build_one_hot_features(interaction), boosted_trees(**params)]
    )
