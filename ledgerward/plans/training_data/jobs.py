"""Entry points that prepare training data.

Unless a job says otherwise, `source` is the encoded patients dataset as CSV, a table or a data folder.
Parquet input is split and sampled by row position, which avoids a shuffle. With `by_content`, and
for all other sources, rows are assigned by their values, so results are stable across file rewrites.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerward.ml.features import build_assembler, index_label
from ledgerward.ml.training import TRAIN_TEST_WEIGHTS
from ledgerward.operators.cleaning import is_complete
from ledgerward.operators.sampling import parquet_row_key, sample_by_class, split_rows
from ledgerward.plans.models.pipelines import SPLIT_SEED, build_one_hot_features
from ledgerward.plans.patients.cleaning import complete_patients
from ledgerward.plans.patients.codebooks import FEATURE_COLUMNS
from ledgerward.sources.datasets import (
    ENCODED_PATIENTS,
    PATIENT_REGISTER,
    is_parquet,
    load,
)
from ledgerward.sources.sinks import export_csv, write_table

_HALF_OF_EACH_OUTCOME = {0: 0.5, 1: 0.5}

log = logging.getLogger(__name__)


def split_train_test(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = SPLIT_SEED,
    by_content: bool = False,
) -> DataFrame:
    """Assign rows to weighted splits, deterministically for a given input and seed.

    Writes each split with all its columns to `split_train_test/side=<name>`.
    """
    encoded_df = load(spark, source, ENCODED_PATIENTS)
    split_df = split_rows(
        encoded_df, weights, seed, _row_key(spark, source, by_content)
    )
    if output:
        write_table(split_df, f"{output}/split_train_test", partition_by="side")
    return split_df.select("id", "stroke", "side")


def sample_stratified(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fractions: Mapping[int, float] = _HALF_OF_EACH_OUTCOME,
    seed: int = 1000,
    by_content: bool = False,
) -> DataFrame:
    """Draw a stratified sample with one fraction per outcome, for example to balance the classes."""
    encoded_df = load(spark, source, ENCODED_PATIENTS)
    sample_df = sample_by_class(
        encoded_df, "stroke", fractions, seed, _row_key(spark, source, by_content)
    )
    return export_csv(sample_df, output, "sample_stratified")


def features_assemble(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a feature vector and label for each complete row. The most frequent outcome is label 0.

    Rows with missing values are counted in the log and written to `features_invalid_rows`.
    """
    encoded_df = load(spark, source, ENCODED_PATIENTS)
    invalid_df = encoded_df.filter(~is_complete(encoded_df))
    n_invalid = invalid_df.count()
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "%d rows lack a value",
        n_invalid,
    )
    assembled_df = build_assembler(FEATURE_COLUMNS).transform(
        index_label(encoded_df.filter(is_complete(encoded_df)), "stroke")
    )
    result = assembled_df.select(
        "id", "stroke", "label", vector_to_array("features").alias("features")
    )
    if output:
        write_table(result, f"{output}/features_assemble")
        write_table(invalid_df, f"{output}/features_invalid_rows")
    return result


def features_one_hot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interaction: bool = True,
) -> DataFrame:
    """One-hot encode the complete records in the patient register.

    Also saves the fitted encoder as `features_one_hot_model`, which `OneHotModel.load` reads.
    """
    patients_df = complete_patients(load(spark, source, PATIENT_REGISTER))
    encoder = build_one_hot_features(interaction).fit(patients_df)
    result = encoder.with_slots(patients_df).select("id", "stroke", "features")
    if output:
        write_table(result, f"{output}/features_one_hot")
        encoder.save(f"{output}/features_one_hot_model")
    return result


def _row_key(spark: SparkSession, source: str, by_content: bool) -> Column | None:
    return (
        parquet_row_key()
        if not by_content and is_parquet(spark, source, ENCODED_PATIENTS)
        else None
    )
