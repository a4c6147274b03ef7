"""Test features, metrics, training and tuning against hand-computed results and plain MLlib."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerward.ml import classifiers, evaluation, features, training
from ledgerward.ml.trees import extract_tree_rules
from ledgerward.session import create_local_df
from ledgerward.workspace import get_checkpoint_dir
from tests.helpers import assert_same_rows, roc_area, to_tuples

ROOT = Path(__file__).resolve().parents[1]


def make_pipeline(classifier) -> Pipeline:
    return Pipeline(stages=[features.build_assembler(["a", "b", "c"]), classifier])


def has_mllib_stage(df) -> bool:
    """Return whether evaluating the DataFrame runs an MLlib stage, which appears as a UDF in the plan."""
    return "UDF" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def points(spark):
    """Return noisy labelled points, a third of which are duplicates of a single row."""
    a, b, c, noise = np.random.default_rng(0).normal(size=(4, 800)).round(2)
    rows = list(zip(a, b, c, (a + b * c + noise > 0.8).astype(int)))
    return create_local_df(
        spark, rows + rows[:1] * 400, "a double, b double, c double, outcome int"
    )


@pytest.fixture(scope="module")
def examples(points):
    return training.split_examples(points, "outcome", seed=1)


class TestFeatures:
    def test_index_label_orders_by_frequency_or_value(self, spark):
        df = create_local_df(spark, zip([10, 9, 11, 11]), "outcome int")
        assert dict(features.index_label(df, "outcome").collect()) == {
            11: 0,
            9: 1,
            10: 2,
        }
        assert dict(features.index_label(df, "outcome", False).collect()) == {
            9: 0,
            10: 1,
            11: 2,
        }

    def test_encodes_high_cardinality_column(self, spark, either_path):
        df = spark.range(12_000).select(
            "id", F.format_string("%05d", "id").alias("code")
        )
        model = features.OneHotFeatures(["code"]).fit(df)
        assert model.getOrDefault(model.n_levels) == [("code", 12_000)]
        encoded_rows = (
            model.transform(df.filter("id IN (0, 11000, 11999)"))
            .orderBy("id")
            .collect()
        )
        actual = [
            (row.features.size, np.flatnonzero(row.features).tolist())
            for row in encoded_rows
        ]
        assert actual == [(11_999, [0]), (11_999, [11_000]), (11_999, [])]
        assert features.index_label(df, "code").filter("label = id").count() == 12_000

    def test_saved_encoder_transforms_new_data(self, spark, tmp_path):
        schema = "job string, x int, constant string"
        train_df = create_local_df(
            spark, [("b", 1, "k"), ("b", 1, "k"), ("a", 1, "k"), ("", 1, "k")], schema
        )
        encoder = features.OneHotFeatures(
            ["job", "x", "constant"], interaction=("job", "x")
        )
        model = training.publish_model(
            Pipeline(stages=[encoder]).fit(train_df), f"{tmp_path}/model"
        )
        new_df = create_local_df(
            spark, [("", 5, "k"), ("a", 6, "k"), ("new", 7, "z")], schema
        )
        assert [list(row.features) for row in model.transform(new_df).collect()] == [
            [0, 1, 5, 0, 5, 0],
            [0, 0, 6, 0, 0, 6],
            [0, 0, 7, 0, 0, 0],
        ]


class TestEvaluation:
    def test_class_metrics(self, spark):
        pairs = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 3 + [(0, 0)] * 4
        metrics_df = evaluation.class_metrics(
            create_local_df(spark, pairs, "label int, prediction int")
        )
        assert_same_rows(
            metrics_df.filter("label = 1"), [(1, 2, 1, 3, 4, 2 / 3, 0.4, 0.5, 0.2, 0.6)]
        )

    def test_auc_matches_unbinned_mllib_evaluator(self, points, either_path):
        scored_df = points.select(
            F.col("outcome").alias("label"), F.round("a", 1).alias("score")
        )
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        metric_names = ["areaUnderROC", "areaUnderPR"]
        expected = [
            evaluator.setMetricName(name).evaluate(scored_df) for name in metric_names
        ]
        assert list(evaluation.curve_areas(scored_df).first()[2:]) == pytest.approx(
            expected, abs=1e-12
        )

    def test_auc_is_null_for_single_class(self, spark):
        scored_df = create_local_df(
            spark, [(1, 0.5), (0, None), (2, 0.1)], "label int, score double"
        )
        assert to_tuples(evaluation.curve_areas(scored_df)) == [(1, 0, None, None)]


class TestTraining:
    def test_duplicates_do_not_skew_split_ratio(self, examples):
        assert examples.n_rows == 1200
        assert examples.side("test").count() == pytest.approx(240, abs=45)

    def test_forest_is_independent_of_input_partitioning(self, points, examples):
        pipeline = make_pipeline(classifiers.random_forest(max_depth=3, n_trees=4))
        repartitioned = training.split_examples(
            points.repartition(5), "outcome", seed=1
        )
        assert_same_rows(
            *(
                training.train(pipeline, split).scored()
                for split in (examples, repartitioned)
            )
        )

    def test_forest_is_independent_of_core_count(self):
        command = [sys.executable, "-m", "tests.forest_fingerprint"]
        processes = [
            subprocess.Popen([*command, cores], cwd=ROOT, stdout=subprocess.PIPE)
            for cores in "24"
        ]
        two_core_output, four_core_output = (
            process.communicate(timeout=600)[0] for process in processes
        )
        assert two_core_output == four_core_output and two_core_output.startswith(
            b"50000 "
        )

    def test_small_test_set_is_fully_scored_in_one_partition(self, points):
        split = training.split_examples(points, "outcome", seed=1, partitions=6)
        experiment = training.train(
            make_pipeline(classifiers.random_forest(3, 4)), split
        )
        test_df = experiment.tested()
        assert test_df.rdd.getNumPartitions() == 1
        assert_same_rows(
            test_df,
            experiment.scored().filter("side = 'test'").select(*test_df.columns),
        )

    def test_single_class_model_returns_probabilities(self, points):
        negatives = training.split_examples(
            points.filter("outcome = 0"), "outcome", seed=1
        )
        experiment = training.train(
            make_pipeline(classifiers.decision_tree()), negatives
        )
        assert to_tuples(experiment.tested().distinct()) == [(0, 0, 0)]

    def test_raises_on_empty_input(self, points):
        with pytest.raises(ValueError, match="no usable rows"):
            training.split_examples(points.limit(0), "outcome", seed=1)

    def test_scoring_works_in_session_with_observed_metrics(self, spark, examples):
        spark.range(1).observe(Observation(), F.count("*")).collect()
        assert (
            training.train(make_pipeline(classifiers.linear_svm(2)), examples)
            .tested()
            .collect()
        )

    def test_published_model_overwrites_previous_and_scores_identically(
        self, points, examples, tmp_path
    ):
        model_path = f"{tmp_path}/model"
        unlabelled_df = points.drop("outcome")
        for n_trees in (2, 3):
            model = training.train(
                make_pipeline(classifiers.random_forest(3, n_trees)), examples
            ).model
            training.publish_model(model, model_path)
        reloaded_scores_df = training.score(
            PipelineModel.load(model_path), unlabelled_df
        )
        assert to_tuples(reloaded_scores_df) == to_tuples(
            training.score(model, unlabelled_df)
        )


def test_tree_rules_match_node_row_counts(spark, examples):
    model = training.train(
        make_pipeline(classifiers.decision_tree(max_depth=4)), examples
    ).model
    nodes = extract_tree_rules(spark, model).collect()
    counts_df = examples.side("train").agg(
        *(F.count_if(F.expr(node.rule)) for node in nodes)
    )
    assert len(nodes) > 3 and list(counts_df.first()) == [node.n for node in nodes]
