"""Test operators against hand-computed and brute-force results, under both execution strategies."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerward.operators import (
    cleaning,
    counting,
    joins,
    ordering,
    ranking,
    sampling,
    summaries,
)
from ledgerward.operators.correlation import correlation_matrix
from ledgerward.operators.distributions import density_curve, histogram
from ledgerward.operators.spatial import find_distant_pair
from ledgerward.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    to_tuples,
)


def make_single_group_df(spark, values, data_type="double"):
    return create_local_df(
        spark, [("all", value) for value in values], f"group string, x {data_type}"
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which have a null key."""
    key = F.when(F.col("id") % 2 == 0, F.col("id"))
    return spark.range(6000, numPartitions=12).withColumn("key", key)


class TestCleaning:
    def test_impute_mean_fills_only_nulls(self, spark):
        imputed_df = cleaning.impute_mean(
            make_single_group_df(spark, [20.0, None, 31.0]), "x"
        )
        assert [row.x for row in imputed_df.collect()] == [20.0, 25.5, 31.0]

    def test_impute_random_uses_one_seeded_value_near_mean(self, spark):
        df = make_single_group_df(spark, [None, None, 10.0, 20.0, 30.0])
        first, same_seed, other_seed = (
            [row.x for row in cleaning.impute_random(df, "x", seed).collect()]
            for seed in (1, 1, 2)
        )
        assert first == same_seed != other_seed
        assert (
            first[0] == first[1]
            and 10 <= first[0] <= 30
            and first[2:] == [10.0, 20.0, 30.0]
        )

    def test_impute_random_requires_two_non_null_values(self, spark):
        assert (
            cleaning.impute_random(make_single_group_df(spark, [None, 10.0]), "x", 1)
            .first()
            .x
            is None
        )

    @pytest.mark.parametrize(
        ("values", "expected"),
        [([0.0, 1.0, None], [-1.0, 1.0, None]), ([0.1] * 7, [0.0] * 7)],
    )
    def test_standardize(self, spark, values, expected):
        scaled_df = cleaning.standardize(
            make_single_group_df(spark, values), {"x": "z"}
        )
        assert [row.z for row in scaled_df.collect()] == expected


class TestRanking:
    def test_top_one_sorts_nulls_last(self, spark):
        df = create_local_df(
            spark, [(1, None, 5), (1, "b", 5), (1, "a", None)], "g int, t string, n int"
        )
        assert to_tuples(ranking.top_one(df, ["g"], [-F.col("n"), "t"])) == [
            (1, "b", 5)
        ]

    def test_exclude_extremes_drops_group_min_and_max(self, spark):
        totals_df = create_local_df(
            spark, [(1, 1), (1, 2), (1, 2), (1, 5), (2, 1), (2, 4)], "g int, n int"
        )
        assert to_tuples(ranking.exclude_extremes(totals_df, ["g"], "n")) == [
            (1, 2),
            (1, 2),
        ]

    def test_first_per_key_preserves_nulls(self, spark):
        df = create_local_df(
            spark, [(None, 2, 7), (None, 1, None)], "k string, seq int, v int"
        )
        first_df = ranking.first_per_key(df, ["k"], "seq")
        assert (
            to_tuples(first_df)
            == to_tuples(ranking.first_per_key(first_df, ["k"], "seq"))
            == [(None, 1, None)]
        )

    def test_most_common_breaks_ties_by_smallest_value(self, spark):
        assert to_tuples(
            ranking.most_common(
                make_single_group_df(spark, [3, 3, 1, 1, 2], "int"), ["x"]
            )
        ) == [(1, 2)]


class TestJoins:
    @pytest.mark.parametrize(
        ("limit", "strategy"),
        [
            (10**6, "BroadcastHashJoin"),
            (50_000, "ShuffledHashJoin"),
            (0, "SortMergeJoin"),
        ],
    )
    def test_lookup_join_avoids_skew_with_every_strategy(
        self, spark, hot_rows, large_table_paths, limit, strategy
    ):
        lookup_df = hot_rows.groupBy("key").count().where(~F.col("key").eqNullSafe(4))
        with session_settings(spark, {joins.BROADCAST_SETTING: str(limit)}):
            joined_df = joins.lookup_join(hot_rows, lookup_df, ["key"], "left")
        expected = [
            (n, None, 3000) if n % 2 else (n, n, None if n == 4 else 1)
            for n in range(6000)
        ]
        assert_same_rows(joined_df, expected)
        assert strategy in get_physical_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.3

    def test_skewed_join_key_matches_across_integer_types(
        self, spark, large_table_paths
    ):
        df = spark.range(600).select("id", (F.col("id") % 2).cast("int").alias("key"))
        lookup_df = create_local_df(
            spark, [(0, "even"), (1, "odd")], "key bigint, name string"
        )
        assert joins.lookup_join(df, lookup_df, ["key"]).count() == 600

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_sparse_lookup_join_matches_plain_lookup(self, spark, either_path, how):
        df = spark.range(6000).selectExpr("id", "if(id % 3 > 0, int(id), null) as key")
        lookup = {None: -1, **{key: 2 * key for key in range(0, 60_000, 7)}}
        lookup_df = create_local_df(spark, lookup.items(), "key bigint, value bigint")
        expected = [
            (*row, lookup.get(row[1]))
            for row in to_tuples(df)
            if how == "left" or row[1] in lookup
        ]
        assert_same_rows(
            joins.sparse_lookup_join(df, lookup_df, ["key"], how), expected
        )

    @pytest.mark.parametrize(
        ("n_keys", "n_moved"), [(1000, range(1000, 1100)), (30_000, [10_000])]
    )
    def test_sparse_lookup_join_shuffles_only_matches_until_filter_saturates(
        self, spark, large_table_paths, tmp_path, n_keys, n_moved
    ):
        spark.range(10_000).write.parquet(f"{tmp_path}/rows")
        lookup_df = spark.range(0, 10 * n_keys, 10).withColumn("found", F.lit(True))
        joined_df = joins.sparse_lookup_join(
            spark.read.parquet(f"{tmp_path}/rows"), lookup_df, ["id"], "left"
        )
        # input_file_name() is empty for rows that have been shuffled.
        result_pdf = joined_df.select(
            "found", (F.input_file_name() == "").alias("moved")
        ).toPandas()
        assert (len(result_pdf), result_pdf.found.count()) == (
            10_000,
            1000,
        ) and result_pdf.moved.sum() in n_moved

    def test_salting_supports_map_and_variant_columns(self, spark, large_table_paths):
        df = spark.range(60).selectExpr(
            "id % 2 id", "map(id, 1) tags", "array(parse_json('1')) raw"
        )
        assert joins.lookup_join(df, spark.range(2), ["id"]).count() == 60

    def test_long_strings_count_toward_broadcast_threshold(self, spark):
        lookup_df = create_local_df(spark, [(1, "x" * 5000)], "id bigint, text string")
        with session_settings(spark, {joins.BROADCAST_SETTING: "1000"}):
            assert "ShuffledHashJoin" in get_physical_plan(
                joins.lookup_join(spark.range(9), lookup_df, ["id"])
            )

    def test_counts_matches_without_materializing_pairs(self, spark):
        df = spark.range(1_000_000).select(F.lit(7).alias("key"))
        assert to_tuples(joins.join_with_match_counts(df, df, "key")) == [(7, 10**12)]


class TestOrdering:
    def test_row_index_avoids_skew_and_preserves_sort_order(self, hot_rows):
        indexed_df = ordering.with_row_index(
            hot_rows.select("key"), ["key"], "n", start=10
        )
        keys = [None] * 3000 + list(range(0, 6000, 2))
        assert to_tuples(indexed_df) == list(enumerate(keys, start=10))
        assert largest_partition_share(indexed_df) < 0.3

    def test_dense_index_orders_by_code_point(self, spark):
        names_df = make_single_group_df(
            spark, ["\U00020bb7", "b", "\uff5e", "B", "b", None], "string"
        )
        expected = [("B", 5), ("b", 6), ("\uff5e", 7), ("\U00020bb7", 8)]
        assert (
            to_tuples(ordering.dense_index(names_df, "x", "code", start=5)) == expected
        )

    def test_dense_ranks(self, spark, either_path):
        records = [(n, [-0.0, 0.0, 9.0][n % 3], (n // 2) ** 3) for n in range(80)]
        df = create_local_df(
            spark, [*records, (80, None, None)], "id int, few double, many int"
        )
        expected = [(n, n % 3 // 2, n // 2) for n in range(80)] + [(80, None, None)]
        assert_same_rows(ordering.dense_ranks(df, ["few", "many"]), expected)

    def test_running_totals(self, spark, either_path):
        records = [(group, n, n % 7) for group in ("a", None) for n in range(60)]
        df = create_local_df(spark, records, "g string, place int, x int")
        total = sum(n % 7 for n in range(60))
        expected = [
            (g, n, x, sum(m % 7 for m in range(n, 60)), total) for g, n, x in records
        ]
        assert_same_rows(
            ordering.running_totals(df, ["g"], [F.desc("place")], ["x"]), expected
        )

    def test_running_totals_without_grouping_keys(self, spark, either_path):
        totals_df = ordering.running_totals(spark.range(20), [], [F.asc("id")], ["id"])
        assert_same_rows(totals_df, [(n, n * (n + 1) // 2, 190) for n in range(20)])


class TestSummaries:
    def test_describe_interpolates_quartiles(self, spark):
        df = make_single_group_df(spark, [1.0, 2.0, 3.0, 10.0, math.nan, None])
        expected = ("all", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)
        assert_same_rows(summaries.describe(df, "x", ["group"]), [expected])

    def test_value_on_iqr_fence_is_not_an_outlier(self, spark):
        df = make_single_group_df(spark, [-2, 2, 2, 2, 3, 4, 4, 7, 8], "int")
        assert to_tuples(summaries.box_stats(df, "x", ["group"])) == [
            ("all", 9, 2, 3, 4, 2, 7, 2)
        ]

    def test_estimated_quartiles_are_within_rank_error(self, spark):
        n = 100_003
        df = spark.range(n, numPartitions=7).select(
            (F.col("id") * 7919 % n).alias("x"), F.lit(math.nan).alias("absent")
        )
        estimates_df = summaries.estimate_quartiles(df, ["x", "absent"], [], 0.001)
        absent_row, x_row = sorted(estimates_df.collect())
        assert tuple(absent_row) == ("absent", 0, None, None, None)
        assert x_row[1:] == pytest.approx((n, n / 4, n / 2, n * 3 / 4), abs=n * 0.001)

    def test_distinct_estimate_is_within_tolerance_and_ignores_duplicates(self, spark):
        def estimate(input_df):
            return input_df.agg(counting.estimate_distinct("id")).first()[0]

        df = spark.range(60_000, numPartitions=1)
        assert estimate(df) == estimate(df.union(df).repartition(5))
        assert estimate(df) == pytest.approx(60_000, rel=0.03)
        assert estimate(df.withColumn("id", F.lit(None).cast("string"))) == 0

    def test_histogram_of_constant_column(self, spark):
        bins_df = histogram(make_single_group_df(spark, [3.0, 3.0]), "x", ["group"], 2)
        assert_same_rows(
            bins_df, [("all", 0, 2.5, 3.0, 0, 0.0), ("all", 1, 3.0, 3.5, 2, 2.0)]
        )

    def test_summaries_without_grouping_keys(self, spark):
        df = make_single_group_df(spark, [1.0, 2.0, 3.0, 10.0])
        for operator in (summaries.describe, summaries.box_stats):
            assert_same_rows(
                operator(df, "x", []), operator(df, "x", ["group"]).drop("group")
            )
        for operator in (histogram, density_curve):
            assert_same_rows(
                operator(df, "x", [], 3), operator(df, "x", ["group"], 3).drop("group")
            )
        assert density_curve(df.limit(1), "x", [], 3).collect() == []

    def test_density_matches_exact_kde_in_sparse_regions(self, spark):
        values = np.array([0.0] * 1500 + [1.0] * 1500 + [500.0])
        curve = (
            density_curve(make_single_group_df(spark, values), "x", ["group"], 300)
            .orderBy("x")
            .collect()
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        z = (
            np.linspace(-3 * bandwidth, 500 + 3 * bandwidth, 300)[:, None] - values
        ) / bandwidth
        expected = np.exp(-z * z / 2).mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
        assert [row.density for row in curve] == pytest.approx(
            expected, rel=1e-9, abs=1e-15
        )

    def test_correlation_is_stable_with_large_offsets_and_unpaired_outliers(
        self, spark
    ):
        noise = np.random.default_rng(0).normal(size=(2, 200))
        a, b = noise[0] + 1e9, noise[0] + noise[1]
        records = [(*pair, 0.1) for pair in zip(a, b)] + [(1e100, None, 0.1)]
        df = create_local_df(
            spark, records, "a double, b double, c double"
        ).repartition(3)
        matrix = {
            row[:2]: row[2:]
            for row in correlation_matrix(df, ["a", "b", "c"]).collect()
        }
        assert (
            matrix["a", "b"]
            == matrix["b", "a"]
            == pytest.approx((200, np.corrcoef(a, b)[0, 1]))
        )
        assert matrix["b", "b"] == (200, 1.0)
        assert matrix["a", "c"] == matrix["c", "c"] == (201, None)


def test_find_distant_pair_handles_single_point_and_near_tie(spark):
    collinear = [("line", "a", 0.0), ("line", "b", 1.0), ("line", "c", 10.0)]
    near_tie = [("tie", "p", -1.0), ("tie", "q", 0.0), ("tie", "r", 1 + 1e-12)]
    df = create_local_df(
        spark,
        [*collinear, *near_tie, (None, "d", 5.0)],
        "g string, name string, x double",
    )
    pairs_df = find_distant_pair(
        df.withColumn("y", F.lit(0.0)), ["g"], ["name"], "x", "y"
    )
    assert_same_rows(
        pairs_df,
        [("line", "c", "a", 10.0), ("tie", "p", "r", 2.0), (None, "d", None, None)],
    )


class TestSampling:
    def test_duplicates_are_numbered_across_partitions(self, hot_rows):
        numbered_df = sampling.number_copies(hot_rows.select("key"), per_task=70)
        unique_rows = [(key, 0) for key in range(0, 6000, 2)]
        assert_same_rows(
            numbered_df, unique_rows + [(None, index) for index in range(3000)]
        )
        assert largest_partition_share(numbered_df.where(F.isnull("key"))) < 0.4

    def test_split_distributes_duplicates_and_is_independent_of_partitioning(
        self, hot_rows
    ):
        df = hot_rows.select("key")
        weights = {"train": 4, "test": 1}
        assignments = to_tuples(sampling.split_rows(df, weights, 1))
        assert_same_rows(
            sampling.split_rows(df.repartition(5), weights, 1), assignments
        )
        assert Counter(assignments) != Counter(
            to_tuples(sampling.split_rows(df, weights, 2))
        )
        assert_same_rows([row[:1] for row in assignments], df)
        test_counts = Counter(
            key is None for key, split in assignments if split == "test"
        )
        assert [test_counts[True], test_counts[False]] == pytest.approx(
            [600, 600], abs=90
        )

    def test_sample_by_class_applies_per_class_fractions(self, spark):
        df = spark.range(8000).withColumn("kind", F.nullif(F.col("id") % 4, F.lit(3)))
        sample = sampling.sample_by_class(
            df, "kind", {0: 0.25, 1: 1.0}, seed=3
        ).collect()
        assert len(set(sample)) == len(sample)
        assert Counter(row.kind for row in sample) == {
            0: pytest.approx(500, abs=80),
            1: 2000,
        }

    def test_rejects_invalid_fractions_and_weights(self, hot_rows):
        with pytest.raises(ValueError, match="fraction"):
            sampling.sample_by_class(hot_rows, "key", {0: 1.5}, 1)
        with pytest.raises(ValueError, match="weights"):
            sampling.split_rows(hot_rows, {"train": 2, "test": -1}, 1)
