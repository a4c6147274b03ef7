"""Classification metrics as DataFrames. `label` is the ground truth and 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.functions.numbers import is_finite
from ledgerward.operators.counting import count_by
from ledgerward.operators.ordering import running_totals

CLASSES = (0, 1)


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return the row count `n` for each observed (`label`, `prediction`) pair."""
    return count_by(scored_df, F.col("label").cast("int"), "prediction").orderBy(
        "label", "prediction"
    )


def class_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest confusion counts and derived metrics for each class.

    A metric is null if its denominator is 0.
    """

    def confusion_counts(label: int) -> Column:
        actual = F.col("label") == label
        predicted = F.col("prediction") == label
        return F.struct(
            F.lit(label).alias("label"),
            F.count_if(actual & predicted).alias("tp"),
            F.count_if(~actual & predicted).alias("fp"),
            F.count_if(actual & ~predicted).alias("fn"),
            F.count_if(~actual & ~predicted).alias("tn"),
        )

    counts_df = scored_df.groupBy(*group_cols).agg(
        F.array(*map(confusion_counts, CLASSES)).alias("_classes")
    )
    tp, fp, fn, tn = map(F.col, ["tp", "fp", "fn", "tn"])
    return counts_df.select(*group_cols, F.inline("_classes")).withColumns(
        {
            "class_precision": F.try_divide(tp, tp + fp),
            "class_recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(tp * 2, tp * 2 + fp + fn),
            "false_positive_rate": F.try_divide(fp, fp + tn),
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        }
    )


def score_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Count the `positives` and `negatives` for each distinct finite `score`.

    For pre-aggregated input, `weight_col` holds the number of examples each row represents.
    """
    valid_df = scored_df.filter(
        is_finite(F.col("score")) & F.col("label").isin(*CLASSES)
    )
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return valid_df.groupBy(*group_cols, "score").agg(
        F.sum(F.when(F.col("label") == 1, weight).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col("label") == 0, weight).otherwise(0)).alias("negatives"),
    )


def curve_points(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a `threshold`."""
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    return _cumulative_counts_by_score(
        score_counts(scored_df, group_cols), group_cols
    ).select(
        *group_cols,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "positives_total").alias("true_positive_rate"),
        F.try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("class_precision"),
    )


def curve_areas(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC (`roc_area`) and PR AUC (`pr_area`) of `score` per group.

    Both are null if a class is absent. Spark's evaluator is not used because it bins the scores
    and needs a separate job for each group.
    """
    return areas_from_counts(score_counts(scored_df, group_cols), group_cols)


def areas_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the same metrics as `curve_areas` from the output of `score_counts`.

    Uses the trapezoidal rule. Each trapezoid is derived from its own row's running totals, so no
    lag window is needed.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    tp = F.col("positives_so_far")
    fp = F.col("negatives_so_far")
    precision = tp / (tp + fp)
    previous_precision = F.try_divide(tp - positives, tp - positives + fp - negatives)
    roc_trapezoid = negatives * (tp - positives / 2)
    pr_trapezoid = (
        positives * (precision + F.coalesce(previous_precision, precision)) / 2
    )

    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return (
        _cumulative_counts_by_score(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(n_positive).alias("n_positive"),
            F.zeroifnull(n_negative).alias("n_negative"),
            F.when(
                has_both_classes, F.sum(roc_trapezoid) / n_positive / n_negative
            ).alias("roc_area"),
            F.when(has_both_classes, F.sum(pr_trapezoid) / n_positive).alias("pr_area"),
        )
    )


def _cumulative_counts_by_score(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return running_totals(
        counts_df, group_cols, [F.desc("score")], ["positives", "negatives"]
    )
