"""Export a fitted decision tree as a DataFrame of human-readable rules."""

from collections.abc import Iterator

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from ledgerward.session import create_local_df
from ledgerward.workspace import temporary_folder

_RULE_SCHEMA = (
    "node_path string, feature string, threshold double, "
    "n bigint, n_positive bigint, prediction int, rule string"
)


def extract_tree_rules(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node of a pipeline's decision tree, with the node's training row counts.

    `node_path` is `T` for the root, and each child appends `L` or `R`. Rows go left if `feature` is
    at most `threshold`; both are null for a leaf. `rule` is a readable SQL predicate that combines
    the split conditions from the root to the node.
    """
    feature_names = model.stages[0].getInputCols()
    nodes = _load_tree_nodes(spark, model.stages[-1])

    def traverse(node: Row, path: str, conditions: list[str]) -> Iterator[tuple]:
        negatives, positives = map(int, node.impurityStats)
        node_stats = negatives + positives, positives, int(positives > negatives)
        rule = " AND ".join(conditions) or "true"
        if node.leftChild < 0:
            yield path, None, None, *node_stats, rule
            return
        feature, (threshold,) = (
            feature_names[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold,
        )
        yield path, feature, threshold, *node_stats, rule
        yield from traverse(
            nodes[node.leftChild],
            f"{path}L",
            [*conditions, f"{feature} <= {threshold}"],
        )
        yield from traverse(
            nodes[node.rightChild],
            f"{path}R",
            [*conditions, f"{feature} > {threshold}"],
        )

    return create_local_df(spark, traverse(nodes[0], "T", []), _RULE_SCHEMA)


def _load_tree_nodes(spark: SparkSession, tree: Model) -> dict[int, Row]:
    """Return the tree's nodes keyed by id.

    Class counts are only exposed in the saved model, so the tree is saved and read back. Collecting
    is safe because the tree depth bounds the number of nodes.
    """
    with temporary_folder(spark, "tree-nodes") as folder:
        tree.save(f"{folder}/model")
        return {
            node.id: node
            for node in spark.read.parquet(f"{folder}/model/data").collect()
        }
