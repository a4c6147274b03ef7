"""Joins that tolerate skewed keys."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ledgerward.session import get_shuffle_partitions
from ledgerward.workspace import Stored, truncate_lineage, store

BROADCAST_SETTING = "spark.ledgerward.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys are salted into splits, sized so that this many fill an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# The Bloom filter is a table of 64-bit words. At maximum load, a third of non-matching keys pass.
_BYTES_PER_WORD, _FEWEST_WORDS = 32, 1024
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 24
_BITS_PER_KEY = 3


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nullable_keys: Collection[str] | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do in a `groupBy`.

    If only some keys can be null on the right, list them in `nullable_keys`; the rest join faster.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    nullable_keys = on if nullable_keys is None else nullable_keys
    conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if name in nullable_keys
            else F.col(name) == F.col(alias)
        )
        for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def attach_scalars(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of `single_row_df` to every row, using a scalar subquery instead of a join."""
    scalars = single_row_df.select(F.struct("*")).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")


def lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, which must have one row per join key. Null keys match.

    The lookup table is materialized first to get its size. It is broadcast if it is no larger than
    `spark.ledgerward.broadcastBytes`; otherwise both sides are shuffled, with hot keys salted.
    """
    spark, lookup = df.sparkSession, store(lookup)
    if not on:
        return attach_scalars(
            df if lookup.n_rows or how == "left" else df.limit(0), lookup.rows
        )
    threshold = _broadcast_limit(df)
    if lookup.n_bytes <= threshold:
        return join_null_safe(df, F.broadcast(lookup.rows), on, how, lookup.nullable)
    salted_df, salted_lookup_df = _salt_hot_keys(df, lookup.rows, on)
    # A shuffle hash join avoids sorting both sides, but holds a lookup table partition in memory.
    strategy = (
        "shuffle_hash"
        if lookup.n_bytes <= threshold * get_shuffle_partitions(spark)
        else "merge"
    )
    joined_df = join_null_safe(
        salted_df, salted_lookup_df.hint(strategy), [*on, "_salt"], how, lookup.nullable
    )
    return joined_df.drop("_salt")


def sparse_lookup_join(
    df: DataFrame, lookup: DataFrame | Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a `lookup_join` optimized for wide rows with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast within
    the same size limit, and only the rows that pass it are shuffled. A left join scans `df` again
    for the remaining rows, so `df` must be deterministic. The filter is skipped if the lookup table
    would saturate it.
    """
    lookup = store(lookup)
    threshold = _broadcast_limit(df)
    n_words = max(
        min(lookup.n_rows // _KEYS_PER_WORD, threshold // _BYTES_PER_WORD),
        _FEWEST_WORDS,
    )
    if lookup.n_bytes <= threshold or lookup.n_rows > _MOST_KEYS_PER_WORD * n_words:
        return lookup_join(df, lookup, on, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        df, lookup.rows, _key_hash(df, lookup.rows, on), n_words
    )
    joined_df = lookup_join(candidates_df, lookup, on, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_df` and rows whose key is definitely not.

    The low bits of the key hash select which bits to set, and the remaining bits select the word.
    """
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    word_idx = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % n_words
    bloom_cols = {"_word": word_idx, "_mask": F.expr(" | ".join(bit_exprs))}

    def with_bloom_columns(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_hash", key_hash).withColumns(bloom_cols)

    bloom_df = truncate_lineage(
        with_bloom_columns(lookup_df)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    probed_df = with_bloom_columns(df).join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows over several `_salt` values, and replicate its lookup row for each.

    The salt is a hash of the row, so partitioning stays deterministic across task retries.
    """
    key_hash = _key_hash(df, lookup_df, on)
    hot_keys_df = F.broadcast(_find_hot_keys(df, key_hash))

    def with_split_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))

    row_salt = F.pmod(F.xxhash64(*map(hashable, df.schema)), F.col("_pieces"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    return (
        with_split_count(df).select(*df.columns, row_salt.alias("_salt")),
        with_split_count(lookup_df).select(
            *lookup_df.columns, all_salts.alias("_salt")
        ),
    )


def hashable(field: StructField) -> Column:
    """Return a column that Spark can hash, cast to string if it contains a map or a variant."""
    is_unhashable = re.search(
        r"map<|(^|[:<])variant($|[,>])", field.dataType.simpleString()
    )
    return F.col(field.name).cast("string") if is_unhashable else F.col(field.name)


def _key_hash(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides, even if one side has a narrower type."""
    common_schema = df.select(*on).union(lookup_df.select(*on)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hashes of keys that need multiple splits. There are fewer such keys than splits."""
    total_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(key_hash.alias("_key")).count()
    row_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    splits_df = counts_df.select(
        "_key", F.ceil(row_fraction * total_splits).alias("_pieces")
    )
    return truncate_lineage(splits_df.filter(F.col("_pieces") > 1))


def join_with_match_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform an inner join that returns each distinct row once, with its count as `n_matches`.

    A many-to-many key would cause row explosion in a plain join. Here each side is pre-aggregated
    and the counts are multiplied, so pass only the columns that the result needs.
    """

    def count_distinct_rows(side_df: DataFrame, count_col: str) -> DataFrame:
        return side_df.groupBy(*side_df.columns).agg(F.count("*").alias(count_col))

    joined_df = count_distinct_rows(left, "_n_left").join(
        count_distinct_rows(right, "_n_right"), on
    )
    n_matches = F.col("_n_left") * F.col("_n_right")
    return joined_df.withColumn("n_matches", n_matches).drop("_n_left", "_n_right")
