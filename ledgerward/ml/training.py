"""Train/test splitting, pipeline fitting and evaluation on held-out data."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.ml.evaluation import (
    CLASSES,
    class_metrics,
    confusion_matrix,
    curve_areas,
)
from ledgerward.operators.counting import count_by
from ledgerward.operators.sampling import assign_split, with_random_draw
from ledgerward.session import to_ddl_schema, map_concurrently, create_local_df
from ledgerward.workspace import truncate_lineage

TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}

_SINGLE_PARTITION_ROWS = 10_000
_MAX_ROWS_PER_PARTITION = 2_000_000
_BASE_PARTITIONS = 3
_SEARCH_PARTITION_FRACTION = 0.25

# Declare both classes so the model stays binary even if one is missing from the training split.
_BINARY_LABEL_METADATA = {
    "ml_attr": {"type": "nominal", "vals": [str(label) for label in CLASSES]}
}

_COMPARISON_COLUMN_TYPES = {
    **dict.fromkeys(["tp", "fp", "fn", "tn"], "bigint"),
    **dict.fromkeys(["accuracy", "roc_area", "pr_area"], "double"),
}


@dataclass(frozen=True)
class Examples:
    """A checkpointed, labelled dataset with a random `draw` and a train/test split (`side`) per row.

    `partitions` optionally overrides the number of tasks in each training stage.
    """

    rows: DataFrame
    n_rows: int
    partitions: int | None = None

    def side(self, split_name: str) -> DataFrame:
        return self.rows.filter(F.col("side") == split_name)


@dataclass(frozen=True)
class Experiment:
    """A fitted model and the examples whose training split it was fitted on."""

    model: PipelineModel
    examples: Examples

    def scored(self) -> DataFrame:
        """Return all examples with `score` and `prediction` added."""
        return score(self.model, self.examples.rows)

    def tested(self) -> DataFrame:
        """Return `label`, `score` and `prediction` for the test split.

        Each task deserializes its own copy of the model, so the input is coalesced before scoring.
        The result is checkpointed to remove the model from its lineage.
        """
        n_test = math.ceil(self.examples.n_rows * TRAIN_TEST_WEIGHTS["test"])
        test_df = self.examples.side("test").coalesce(
            choose_partition_count(n_test, in_search=True)
        )
        return truncate_lineage(
            score(self.model, test_df).select("label", "score", "prediction")
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return class counts (per split and overall) and test metrics, keyed by report name."""
        predictions_df = self.tested()
        splits_df = self.examples.rows.withColumn(
            "side", F.explode(F.array("side", F.lit("all")))
        )
        return {
            "class_counts": count_by(splits_df, "side", F.col("label").cast("int")),
            "confusion_matrix": confusion_matrix(predictions_df),
            "class_metrics": class_metrics(predictions_df),
            "curve_areas": curve_areas(predictions_df),
        }

    def metrics_by_side(self) -> DataFrame:
        """Return `class_metrics` and AUCs per split and class, with the overall class count `n_label`."""
        scored_df = truncate_lineage(
            self.scored().select("side", "label", "score", "prediction")
        )
        # Null-label placeholder rows keep empty splits in the result without affecting any counts.
        placeholder_df = create_local_df(
            scored_df.sparkSession, zip(TRAIN_TEST_WEIGHTS), "side string"
        )
        metrics_df = class_metrics(
            scored_df.unionByName(placeholder_df, allowMissingColumns=True), ["side"]
        )
        n_label = (
            F.sum(F.col("tp") + F.col("fn"))
            .over(Window.partitionBy("label"))
            .alias("n_label")
        )
        joined_df = metrics_df.join(curve_areas(scored_df, ["side"]), "side", "left")
        return joined_df.select(
            "side", "label", n_label, *metrics_df.columns[2:], "roc_area", "pr_area"
        )


def split_examples(
    df: DataFrame,
    label_col: str,
    seed: int,
    unique_key: str | None = None,
    partitions: int | None = None,
) -> Examples:
    """Randomly split rows 80/20 into train and test sets. `label_col` must contain 0 or 1.

    Random forests sample by partition and row position, so the rows are repartitioned and sorted by
    `draw`. This makes the model independent of the input partitioning and the cluster.
    """
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError("there are no usable rows to train on")
    partitioned_df = repartition_by_draw(
        with_random_draw(df, seed, unique_key),
        partitions or choose_partition_count(n_rows),
    )
    labelled_df = partitioned_df.select(
        "*",
        F.col(label_col).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        assign_split(F.col("draw"), TRAIN_TEST_WEIGHTS).alias("side"),
    )
    return Examples(truncate_lineage(labelled_df), n_rows, partitions)


def fit(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit a pipeline. Copying drops the training summary, which would be serialized with every task."""
    return pipeline.fit(df).copy()


def train(pipeline: Pipeline, examples: Examples) -> Experiment:
    """Fit a pipeline, including its feature stages, on the training split only."""
    return Experiment(fit(pipeline, examples.side("train")), examples)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score` and `prediction` columns. No label column is required.

    The score is the probability of class 1, or the signed margin for a model without probabilities.
    """
    transformed_df = model.transform(df)
    if "probability" in transformed_df.columns:
        score_expr = vector_to_array("probability")[1]
        threshold = 0.5
    else:
        score_expr = vector_to_array("rawPrediction")[1]
        threshold = 0.0
    scored_df = transformed_df.select(*df.columns, score_expr.alias("score"))
    return scored_df.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def publish_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to `path`, overwriting any existing one, and return the reloaded model."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def compare_pipelines(
    pipelines: Mapping[str, Pipeline], examples: Examples
) -> DataFrame:
    """Fit pipelines concurrently on one split and return test metrics. `is_best` flags the top ROC AUC."""
    spark = examples.rows.sparkSession

    def fit_and_test(name: str) -> DataFrame:
        return (
            train(pipelines[name], examples).tested().withColumn("model", F.lit(name))
        )

    predictions_df = reduce(
        DataFrame.union,
        map_concurrently(spark, fit_and_test, pipelines, len(pipelines)),
    )
    metrics_df = class_metrics(predictions_df, ["model"]).filter(F.col("label") == 1)
    results = (
        metrics_df.join(curve_areas(predictions_df, ["model"]), "model")
        .orderBy("model")
        .collect()
    )
    best = max(results, key=lambda row: row.roc_area or 0, default=None)
    rows = [
        (
            row.model,
            examples.n_rows,
            *(row[name] for name in _COMPARISON_COLUMN_TYPES),
            row is best,
        )
        for row in results
    ]
    return create_local_df(
        spark,
        rows,
        f"model string, n_rows bigint, {to_ddl_schema(_COMPARISON_COLUMN_TYPES)}, is_best boolean",
    )


def choose_partition_count(n_rows: int, in_search: bool = False) -> int:
    """Choose the number of partitions for training on `n_rows` rows.

    Every partition sends its own statistics in each iteration, so the count grows slowly with the
    row count. Fits in a hyperparameter search run concurrently, so each needs even fewer partitions
    to keep the cluster busy.
    """
    target_partitions = math.sqrt(n_rows / _SINGLE_PARTITION_ROWS)
    if in_search and target_partitions > _BASE_PARTITIONS:
        target_partitions = max(
            target_partitions * _SEARCH_PARTITION_FRACTION, _BASE_PARTITIONS
        )
    return math.ceil(max(target_partitions, n_rows / _MAX_ROWS_PER_PARTITION))


def repartition_by_draw(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort by `draw` so that partitioning and row order are deterministic."""
    return df.repartition(partitions, "draw").sortWithinPartitions("draw")
