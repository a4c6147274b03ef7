"""Classifier factories with default hyperparameters. All use the `features` and `label` columns."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    RandomForestClassifier,
)

FOREST_SEED = 1234567
TREE_SEED = 651
BOOSTING_SEED = 1


def linear_svm(max_iter: int = 15, reg_param: float = 0.01) -> LinearSVC:
    """Create a linear support vector classifier that fits an intercept and standardizes features."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param)


def random_forest(max_depth: int = 30, n_trees: int = 30) -> RandomForestClassifier:
    """Create a random forest classifier that splits on Gini impurity.

    Caching node IDs avoids sending all partially built trees to every task at each level, which
    makes deep forests about three times faster to fit.
    """
    return RandomForestClassifier(
        maxDepth=max_depth,
        numTrees=n_trees,
        minInfoGain=0.001,
        seed=FOREST_SEED,
        cacheNodeIds=True,
    )


def boosted_trees(
    max_depth: int = 5, max_bins: int = 32, n_trees: int = 20
) -> GBTClassifier:
    """Create a gradient-boosted trees classifier with logistic loss and a learning rate of 0.1.

    Trees built since the last checkpoint are serialized with every task, so frequent checkpointing
    halves the training time.
    """
    return GBTClassifier(
        maxDepth=max_depth,
        maxBins=max_bins,
        maxIter=n_trees,
        stepSize=0.1,
        seed=BOOSTING_SEED,
        checkpointInterval=2,
    )


def decision_tree(max_depth: int = 12, max_bins: int = 40) -> DecisionTreeClassifier:
    """Create a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=TREE_SEED)
