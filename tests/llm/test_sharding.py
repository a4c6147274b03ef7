import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerward.llm import sharding
from ledgerward.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.mark.parametrize("numpy_population", [0, 10**9])
def test_counts_follow_hypergeometric_distribution(monkeypatch, numpy_population):
    monkeypatch.setattr(sharding, "_NUMPY_POPULATION", numpy_population)
    frequencies = Counter(
        communication_matrix([5, 0, 4, 3], 3, seed)[2, 1] for seed in range(3000)
    )
    for count in range(5):
        probability = math.comb(4, count) * math.comb(8, 4 - count) / math.comb(12, 4)
        assert frequencies[count] / 3000 == pytest.approx(probability, abs=0.025)


def test_matrix_has_exact_marginals_for_billions_of_rows():
    matrix = communication_matrix([10**8 + 1] * 300, 7, seed=1)
    assert set(matrix.sum(axis=1)) == {10**8 + 1} and np.ptp(matrix.sum(axis=0)) <= 1
    assert matrix.std() == pytest.approx(math.sqrt(10**8 / 7 * 6 / 7), rel=0.1)


def test_shuffle_is_uniform_and_independent_of_input_partitioning(spark):
    input_df = spark.range(6007).select((F.col("id") % 3004).alias("doc_id"))
    sharded_df = shuffle_into_shards(input_df, 5)
    sharded_pdf = sharded_df.toPandas()
    assert sorted(sharded_pdf.shard.value_counts()) == [1201, 1201, 1201, 1202, 1202]
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sharded_pdf.corr().doc_id.drop("doc_id").abs().max() < 0.05
    assert (sharded_pdf.groupby("doc_id").shard.nunique() == 1).mean() == pytest.approx(
        1 / 5, abs=0.03
    )

    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(sharded_df))
    assert_same_rows(shuffle_into_shards(input_df.repartition(3), 5), sharded_df)
    assert set(shuffle_into_shards(input_df, 5, seed=1).collect()) != set(
        sharded_df.collect()
    )


@pytest.mark.parametrize("n_texts", [1, 9000], ids=["equal rows", "different rows"])
def test_hot_key_does_not_skew_partitions(spark, monkeypatch, n_texts):
    partition_sizes = []

    def communication_matrix_spy(sizes, *args):
        partition_sizes.extend(sizes)
        return communication_matrix(sizes, *args)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    input_df = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"),
        (F.col("id") % n_texts).cast("string").alias("text"),
        F.create_map(F.lit("a"), F.lit(1)).alias("count"),
    )
    sharded_table = (
        shuffle_into_shards(input_df, 4, part_rows=50).drop("count").toArrow()
    )
    assert max(partition_sizes) <= 100
    assert_same_rows(sharded_table.select(["doc_id", "text"]), input_df.drop("count"))
    assert_same_rows(
        sharded_table.select(["shard", "slot"]), [divmod(n, 2250) for n in range(9000)]
    )
    assert_same_rows(
        shuffle_into_shards(input_df.repartition(3), 4, part_rows=50).drop("count"),
        sharded_table,
    )


def test_edge_case_rows_keep_columns_with_more_shards_than_rows(spark):
    extra_columns = {"tags": F.create_map(F.lit("a"), "lang"), "slot": F.lit("x")}
    docs = documents(spark, make_edge_case_rows()).withColumns(extra_columns)
    sharded_table = shuffle_into_shards(docs, 40).toArrow()
    assert_same_rows(
        sharded_table.drop_columns(["shard", "slot"]), docs.drop("slot").toArrow()
    )
    assert_same_rows(
        sharded_table.select(["shard", "slot"]),
        [(shard, 0) for shard in range(len(make_edge_case_rows()))],
    )


@pytest.mark.parametrize(
    ("most_hashed", "join"), [(100, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_full_rows_are_shuffled_only_once(
    spark, monkeypatch, capsys, most_hashed, join
):
    monkeypatch.setattr(sharding, "_MOST_HASHED_ROWS", most_hashed)
    shuffle_into_shards(documents(spark, make_edge_case_rows()), 3).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput.*", plan)
    assert sum("row#" in columns for columns in exchange_inputs) == 1 and join in plan


@pytest.mark.parametrize(
    ("part_rows", "most_hashed", "order"),
    [
        (
            250_000,
            100,
            [0, 0, 6, 1, 7, 9, 10, 2, 3, 3, 7, 4, 6, 4, 5, 7, 5, 10, 2, 9, 1, 7],
        ),
        (1, 0, [6, 5, 3, 7, 2, 4, 2, 7, 9, 0, 0, 4, 6, 9, 1, 10, 7, 5, 7, 1, 10, 3]),
    ],
    ids=["small parts", "crowded parts"],
)
def test_edge_case_row_order_is_deterministic_for_fixed_seed(
    spark, monkeypatch, part_rows, most_hashed, order
):
    monkeypatch.setattr(sharding, "_MOST_HASHED_ROWS", most_hashed)
    rows = make_edge_case_rows()
    sharded_rows = shuffle_into_shards(
        documents(spark, rows * 2), 3, part_rows=part_rows
    ).collect()
    assert [
        rows.index(row[:4])
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == order


def test_shard_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2, key="id"),
        f"{tmp_path}/out",
        file_rows=10,
    )
    paths = sorted(tmp_path.glob("out/shard=1/*/*.parquet"))
    slots_per_file = [pq.read_table(path)["slot"].to_pylist() for path in paths]
    assert slots_per_file == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
