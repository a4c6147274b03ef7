"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names, and return empty output for empty
input. Texts are never truncated, and a null language or source is treated as its own group.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerward.llm.decontamination import decontaminate
from ledgerward.llm.mixing import Mixture, mix_sources
from ledgerward.llm.near_duplicates import drop_near_duplicates
from ledgerward.llm.quality import drop_low_quality
from ledgerward.llm.sharding import shuffle_into_shards
from ledgerward.llm.tables import materialize, read_table, scratch_tables

MIXTURE = Mixture(min_entropy=0.98, max_epochs=2.0, budget=0.8)
N_SHARDS = 40


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers.

    Null and empty texts count as short. Duplicate rows are kept or dropped together, and a null id
    does not cause a row to be dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% five-word shingle similarity.

    Duplicate rows are reduced to one. Texts with no words and rows with a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that matches a benchmark item, since the surrounding text may leak the answer.

    Null and empty texts never match. Each row is processed independently, regardless of its id.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0.0)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens with rebalanced source weights; rows of small sources may appear twice.

    Null and empty texts count as one token. Duplicate rows are sampled together, and ids may be null.
    """
    return mix_sources(docs, MIXTURE)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows uniformly and add the `shard` and `slot` columns.

    Every row gets a unique position, including duplicate rows and rows with nulls.
    """
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each as Parquet in the shared directory."""
    docs, (_, last_stage) = read_table(spark, sf_dir, "documents"), STAGES[-1]
    with scratch_tables(spark, "corpus") as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
