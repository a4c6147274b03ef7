"""Feature vectors and label indexing. Category levels stay in a DataFrame to support high cardinality."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import running_totals
from ledgerward.workspace import Stored, store


def build_assembler(columns: Sequence[str], invalid: str = "error") -> VectorAssembler:
    """Create the pipeline stage that assembles numeric columns into a `features` vector."""
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=invalid
    )


def rank_levels(
    df: DataFrame, columns: Sequence[str], by_frequency: bool = True
) -> DataFrame:
    """Return each distinct non-null `level` with its column's `position` and its `rank` in that column.

    All columns must have the same type. Ranks are zero-based, ordered by descending frequency with
    ties broken by ascending value, or by value alone if `by_frequency` is false.
    """
    unpivoted_df = df.select(
        F.posexplode(F.array(*columns)).alias("position", "level")
    ).dropna()
    counts_df = (
        unpivoted_df.groupBy("position", "level").count().withColumn("n", F.lit(1))
    )
    sort_order = [F.desc("count"), F.asc("level")] if by_frequency else [F.asc("level")]
    ranked_df = running_totals(counts_df, ["position"], sort_order, ["n"])
    return ranked_df.select(
        "position", "level", (F.col("n_so_far") - 1).cast("int").alias("rank")
    )


def index_label(df: DataFrame, column: str, by_frequency: bool = True) -> DataFrame:
    """Add `label`, a zero-based index of a column's classes, ordered by descending frequency or by value.

    Frequency-based labels swap when the majority class changes, so the training jobs do not use this.
    """
    labels_df = (
        rank_levels(df, [column], by_frequency)
        .select("level", "rank")
        .toDF(column, "label")
    )
    return lookup_join(df, labels_df, [column], "left")


class _OneHotParams(DefaultParamsReadable, DefaultParamsWritable):
    columns = Param(
        Params._dummy(), "columns", "input columns, in the order of their slots"
    )
    interaction = Param(
        Params._dummy(), "interaction", "a text and a numeric column, or nothing"
    )


class OneHotFeatures(Estimator, _OneHotParams):
    """Estimator that learns the levels of the string columns in `columns` for one-hot encoding.

    Features keep the input column order. `RFormula` is similar, but collects the levels to the
    driver and fails on single-level columns.
    """

    def __init__(self, columns: Sequence[str] = (), interaction: Sequence[str] = ()):
        super().__init__()
        self._set(columns=list(columns), interaction=list(interaction))

    def _fit(self, dataset: DataFrame) -> "OneHotModel":
        columns = self.getOrDefault(self.columns)
        dtypes = dict(dataset.dtypes)
        categorical_cols = [name for name in columns if dtypes[name] == "string"]
        levels = store(rank_levels(dataset, categorical_cols))
        cardinalities = dict(levels.rows.groupBy("position").count().collect())
        n_levels = [
            (name, cardinalities.get(position, 0))
            for position, name in enumerate(categorical_cols)
        ]
        return self._copyValues(OneHotModel(levels))._set(n_levels=n_levels)


class OneHotModel(Model, _OneHotParams):
    """Model that builds `features` from the fitted `levels` table. Supports pipeline persistence.

    A numeric column takes one vector slot. A categorical column takes one per level, with the last
    level dropped; unseen levels are encoded like the last. The interaction term adds one slot per
    level, containing the numeric value or 0.
    """

    n_levels = Param(
        Params._dummy(), "n_levels", "each text column with the number of its levels"
    )

    def __init__(self, levels: Stored | None = None):
        super().__init__()
        self.levels = levels

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add `features` as an array of doubles rather than an ML vector."""
        n_levels = dict(self.getOrDefault(self.n_levels))
        ranked_df = df
        for position, name in enumerate(n_levels):
            column_levels_df = self.levels.rows.filter(
                F.col("position") == position
            ).drop("position")
            rank_lookup = replace(self.levels, rows=column_levels_df).renamed(
                name, f"_{name}_rank"
            )
            ranked_df = lookup_join(ranked_df, rank_lookup, [name], "left")

        feature_arrays = [
            (
                _one_hot(name, n_levels[name] - 1, F.lit(1))
                if name in n_levels
                else _to_double_array(F.col(name))
            )
            for name in self.getOrDefault(self.columns)
        ]
        if interaction := self.getOrDefault(self.interaction):
            categorical_col, numeric_col = interaction
            feature_arrays.append(
                _one_hot(categorical_col, n_levels[categorical_col], F.col(numeric_col))
            )
        return ranked_df.select(
            *df.columns, F.concat(*feature_arrays).alias("features")
        )

    def write(self) -> DefaultParamsWriter:
        return _LevelsWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LevelsReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_slots(dataset).withColumn(
            "features", array_to_vector("features")
        )


class _LevelsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.levels.rows.write.parquet(f"{path}/levels")


class _LevelsReader(DefaultParamsReader):
    def load(self, path: str) -> OneHotModel:
        model = super().load(path)
        model.levels = store(self.sparkSession.read.parquet(f"{path}/levels"))
        return model


def _one_hot(categorical_col: str, size: int, value: Column) -> Column:
    """Build an array of `size` zeros, with `value` at the level's rank if that index is in range."""
    rank = F.col(f"_{categorical_col}_rank")
    zero = F.lit(0.0)
    encoded = F.concat(
        F.array_repeat(zero, rank),
        _to_double_array(value),
        F.array_repeat(zero, size - 1 - rank),
    )
    return F.when(rank < size, encoded).otherwise(F.array_repeat(zero, size))


def _to_double_array(value: Column) -> Column:
    return F.array(value.cast("double"))
