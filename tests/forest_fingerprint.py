"""Train a random forest on a given number of cores and print a checksum of its predicted probabilities."""

import sys

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from ledgerward.ml import classifiers, features, training
from ledgerward.session import build_session

if __name__ == "__main__":
    settings = {
        "spark.master": f"local[{sys.argv[1]}]",
        "spark.sql.shuffle.partitions": sys.argv[1],
    }
    ids = build_session("forest fingerprint", settings).range(50_000)
    rows = ids.selectExpr(
        "hash(id) % 99 AS a", "hash(id, 1) % 99 AS b", "int(a > hash(id, 2) % 99) AS y"
    )
    forest = Pipeline(
        stages=[features.build_assembler(["a", "b"]), classifiers.random_forest(4, 5)]
    )
    scored = training.train(forest, training.split_examples(rows, "y", seed=1)).scored()
    print(*scored.agg(F.count("*"), F.sum(F.hash("a", "b", "side", "score"))).first())
