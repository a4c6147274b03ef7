"""A word-level probabilistic suffix tree (based on Ron, Singer and Tishby, Machine Learning 1996).

The root holds the full training vocabulary. Deeper nodes (states) are contexts that are frequent enough
to test and whose next-word distribution diverges from that of their suffix. The model grows with the
corpus, so it is stored in DataFrames.

Each n-gram's weights are stored as deltas from its suffix. The deltas telescope, so a text's score is
a sum over its n-grams, which can be looked up in any order.

A text's n-gram keys are several times larger than the text, and more of them must be shuffled as the
corpus grows. The work is therefore split into passes, each of which frees its disk space for the next.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.tables import Materialize, materialize, scratch_tables, utf8_bytes
from ledgerward.llm.texts import (
    TextBuffer,
    to_list_array,
    iter_text_chunks,
    mix64,
    group_indices,
    positions_in_group,
    run_starts,
)
from ledgerward.session import get_shuffle_partitions
from ledgerward.workspace import broadcast_value, short_lived_shuffles

# End-of-text token: the hash of the empty word, which never occurs in a text.
_END = 0
_KEYS_PER_TALLY = 1 << 21
_ROWS_PER_BATCH = 1 << 17
_KEYS_PER_BUCKET = 1 << 17
# Shuffle budget per pass: keys per corpus token for counting and for joining, and the minimum budget.
_COUNTED_PER_TOKEN = 3 / 4
_JOINED_PER_TOKEN = 1 / 6
_KEYS_FOR_ONE_PASS = 1 << 22
_WEIGHTS = ("known", "base", "gain", "depth")
# Bloom filters are arrays of 64-bit cells. Saturation adds false positives but never false negatives.
_KEYS_PER_CELL = 4
_MOST_CELLS = 1 << 22
_BITS_PER_KEY = 3
_FILTER_PROBES = 1 << 16
# A partition is considered skewed if its key count exceeds this multiple of the mean.
_MOST_SKEW = 2

_Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. `weights` holds what each occurrence of an n-gram contributes to a text's totals.

    Each n-gram has a hash `key` and a training count `n`. A word adds 1 to `known` and its log10 odds
    against the unknown word to `base`. A state adds its log10 backoff factor to `gain`, and the length
    difference from the next shorter state to `depth`. A state followed by one of its explicit next
    words adds to `gain` the correction from that word's backoff probability to the state's own estimate.
    """

    weights: DataFrame
    n_tokens: int
    log_unknown: float
    max_depth: int


@dataclass(frozen=True)
class _CountPartition:
    """The hash partition of keys counted in pass `no` of `n_passes`, split into `n_buckets` buckets."""

    no: int
    n_passes: int
    n_buckets: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.n_passes == self.no

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Assign keys to equal-width ranges, so that sorted keys produce sorted bucket ids."""
        return (keys >> 32) * self.n_buckets >> 32


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    pseudo_count: float = 0.1,
    discount: float = 0.75,
) -> SuffixTree:
    """Fit a suffix tree on the `text` column, using one or two passes per depth.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended; a null or empty
    text has only the end token. Words and n-grams are identified by 64-bit hashes. Duplicate rows are
    all counted. With empty input, the model treats every token as the unknown word, with probability 1.

    An n-gram is tested if it occurs at least `min_count` times, regardless of corpus size. A context is
    retained if its count times its Kullback-Leibler divergence from its suffix exceeds the Bayesian
    information criterion (BIC) penalty for its parameters. The root adds `pseudo_count` to every word,
    including the unknown word; other states subtract `discount` and back off to their suffix.
    """
    if not 0 < discount < min_count or pseudo_count <= 0:
        raise ValueError(
            "all settings must be positive, and discount must be below min_count"
        )
    spark = docs.sparkSession
    texts = docs.select(utf8_bytes("text"))
    n = F.col("n")
    with (
        short_lived_shuffles(spark),
        scratch_tables(spark, "suffix-tree") as checkpoint,
    ):
        vocabulary = checkpoint(_count_words(texts))
        n_words, n_tokens = _count_totals(vocabulary)
        smoothed_total = n_tokens + pseudo_count * (n_words + 1)
        weight_dfs = [
            vocabulary.withColumns(
                _fill_weight_columns(known=F.lit(1), base=F.log10(n / pseudo_count + 1))
            )
        ]
        root_columns = {"prob": (n + pseudo_count) / smoothed_total, "depth": F.lit(0)}
        level, depth = vocabulary.where(n >= min_count).withColumns(root_columns), 0
        n_frequent, n_occurrences = _count_totals(level)
        while depth < max_depth and n_frequent:
            depth += 1
            bloom_filter = _build_bloom_filter(level, n_frequent)
            n_keys = _estimate_bloom_positives(bloom_filter, n_occurrences, n_tokens)
            n_passes = _required_passes(n_keys, n_tokens * _COUNTED_PER_TOKEN)
            n_buckets = max(
                math.ceil(n_keys / n_passes / _KEYS_PER_BUCKET),
                get_shuffle_partitions(spark),
            )
            partitions = (
                _CountPartition(pass_idx, n_passes, n_buckets)
                for pass_idx in range(n_passes)
            )
            count_dfs = (
                checkpoint(_count_ngrams(texts, depth + 1, bloom_filter, min_count, p))
                for p in partitions
            )
            counts = reduce(DataFrame.union, count_dfs)
            level, deltas = _smooth_and_prune_contexts(
                level, counts, depth, discount, math.log(n_tokens) / 2, checkpoint
            )
            weight_dfs.append(deltas)
            n_frequent, n_occurrences = _count_totals(counts)
        by_key = reduce(DataFrame.unionByName, weight_dfs).groupBy("key")
        weights = by_key.agg(
            F.max(n).alias("n"), *(F.sum(name).alias(name) for name in _WEIGHTS)
        )
        return SuffixTree(
            materialize(weights),
            n_tokens,
            math.log10(pseudo_count / smoothed_total),
            depth,
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, n_shipped: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `mean_depth` for each row.

    `score` is the log10 probability of the whole text, with each token predicted by the longest
    suffix of its history that is a state; `mean_depth` is the mean length of those suffixes.
    `base_score` uses only the root. Null texts are treated as empty. Rows are scored independently,
    so ids may be null or duplicated. Empty input gives empty output, and other columns are ignored.

    The weights of up to `n_shipped` frequent n-grams are broadcast, and the rest are joined in
    afterwards. This setting trades memory for shuffle volume and does not affect the result.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        min_count = _min_broadcast_count(tree.weights, n_shipped)
        frequent_weights = (
            tree.weights.where(F.col("n") >= min_count)
            .drop("n")
            .toArrow()
            .to_pandas()
            .set_index("key")
        )
        rare_weights = tree.weights.where(F.col("n") < min_count)
        n_rare, n_occurrences = _count_totals(rare_weights)
        rare_filter = _build_bloom_filter(rare_weights, n_rare)
        max_length = tree.max_depth + 1
        n_keys = _estimate_bloom_positives(
            rare_filter, n_occurrences, tree.n_tokens * max_length
        )
        # Every pass rereads the rare weights, so keep passes large enough that this read does not dominate.
        n_passes = _required_passes(
            n_keys, max(tree.n_tokens * _JOINED_PER_TOKEN, 2 * n_rare)
        )
        id_type = docs.schema["doc_id"].dataType.simpleString()
        weight_fields = ", ".join(f"{name} double" for name in _WEIGHTS)
        schema = (
            f"doc_id {id_type}, n_tokens bigint, {weight_fields}, rare array<bigint>"
        )
        texts = docs.select("doc_id", utf8_bytes("text"))
        score_dfs = []
        with (
            broadcast_value(spark, (frequent_weights, rare_filter)) as broadcast,
            _open_weights_lookup(rare_weights, n_rare, n_passes) as join_weights,
        ):
            for pass_idx in range(n_passes):
                pass_texts = texts.where(
                    F.pmod(F.xxhash64("text"), F.lit(n_passes)) == pass_idx
                )
                partial_scores = pass_texts.mapInArrow(
                    lambda batches: _score_batches(
                        batches, *broadcast.value, max_length
                    ),
                    schema,
                )
                score_dfs.append(
                    _finalize_scores(partial_scores, join_weights, tree.log_unknown)
                )
        return reduce(DataFrame.union, score_dfs)


@contextmanager
def _open_weights_lookup(
    weights: DataFrame, n_weights: int, n_passes: int
) -> Iterator[_Lookup]:
    """Yield a function that joins the rows of one pass to `weights` on `key`.

    The weights and the number of passes both grow with the corpus, so the weights are shuffled once
    into partitions small enough for a hash join and persisted on executor disks for all passes.
    Adaptive query execution cannot split those partitions, so a pass with a hot key reshuffles the weights.
    """
    n_partitions = max(
        math.ceil(n_weights / _KEYS_PER_BUCKET),
        get_shuffle_partitions(weights.sparkSession),
    )
    partitioned_weights = (
        weights.drop("n")
        .repartition(n_partitions, "key")
        .persist(StorageLevel.DISK_ONLY)
    )

    def join_weights(rows: DataFrame) -> DataFrame:
        # Avoid a broadcast join: Spark badly underestimates the size of a compressed table of arrays.
        if n_passes == 1 or _is_skewed(rows, n_partitions):
            return rows.join(weights.hint("merge"), "key")
        return rows.repartition(n_partitions, "key").join(
            partitioned_weights.hint("shuffle_hash"), "key"
        )

    try:
        yield join_weights
    finally:
        partitioned_weights.unpersist()


def _is_skewed(rows: DataFrame, n_partitions: int) -> bool:
    """Return whether shuffling by `key` would produce a skewed partition."""
    partition_sizes = rows.groupBy(F.pmod(F.hash("key"), F.lit(n_partitions))).count()
    max_size, total = partition_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    return max_size > _MOST_SKEW * max(total / n_partitions, _KEYS_PER_BUCKET)


def _finalize_scores(
    partial_scores: DataFrame, join_weights: _Lookup, log_unknown: float
) -> DataFrame:
    """Add the weights of each text's `rare` n-grams to its partial sums and materialize the scores."""
    with scratch_tables(partial_scores.sparkSession, "language-model") as checkpoint:
        indexed = checkpoint(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_matches = join_weights(
            indexed.select("row", F.explode("rare").alias("key"))
        )
        rare_sums = rare_matches.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in _WEIGHTS)
        )
        known, base, gain, depth = (
            F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) for name in _WEIGHTS
        )
        base_score = base + F.col("n_tokens") * log_unknown
        scores = indexed.join(rare_sums, "row", "left").select(
            "doc_id",
            "n_tokens",
            known.cast("bigint").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + gain).alias("score"),
            (depth / F.col("n_tokens")).alias("mean_depth"),
        )
        return materialize(scores)


def _count_totals(counts: DataFrame) -> tuple[int, int]:
    """Return the number of n-grams in `counts` and their total number of occurrences."""
    return tuple(counts.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first())


def _required_passes(n_keys: float, keys_per_pass: float) -> int:
    return max(math.ceil(n_keys / max(keys_per_pass, _KEYS_FOR_ONE_PASS)), 1)


def _fill_weight_columns(**overrides) -> dict:
    """Return expressions for all weight columns, defaulting to 0 for any not in `overrides`."""
    return {name: overrides.get(name, F.lit(0)).cast("double") for name in _WEIGHTS}


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets that delimit each text."""
    texts = TextBuffer(column, lower_ascii=True)
    words = texts.words()
    tokens = np.insert(texts.hashes(words).view(np.int64), words.bounds[1:], _END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of the context (first n-1 tokens) and suffix (last n-1 tokens)."""
    return mix64(mix64(context.view(np.uint64)) + suffix.view(np.uint64)).view(np.int64)


def _hash_ngrams(tokens: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Return the keys of the n-grams ending at each token, for lengths 1 to `max_length`.

    The result includes n-grams that cross text boundaries.
    """
    keys = [tokens]
    while len(keys) < max_length:
        keys.append(_key(np.roll(keys[-1], 1), keys[-1]))
    return keys


def _build_bloom_filter(table: DataFrame, n_keys: int) -> np.ndarray:
    """Build a Bloom filter over `key`. A key's low bits select the bits to set; the next bits select the cell."""
    cells = np.zeros(
        min(1 << (n_keys // _KEYS_PER_CELL).bit_length(), _MOST_CELLS), np.int64
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(key, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    cell_idx = (
        F.shiftright("key", 6 * _BITS_PER_KEY).bitwiseAND(len(cells) - 1).cast("int")
    )
    cell_masks = (
        table.groupBy(cell_idx.alias("cell"))
        .agg(F.bit_or(F.expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _bloom_might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that may be in the Bloom filter."""
    cells = bloom_filter[(keys >> 6 * _BITS_PER_KEY) & (len(bloom_filter) - 1)]
    bits = (cells >> ((keys >> 6 * i) & 63) for i in range(_BITS_PER_KEY))
    return reduce(np.bitwise_and, bits, 1).astype(bool)


def _estimate_bloom_positives(
    bloom_filter: np.ndarray, n_members: int, n_keys: int
) -> float:
    """Estimate how many of `n_keys` keys pass the Bloom filter, given that `n_members` are true positives."""
    probe_keys = mix64(np.arange(_FILTER_PROBES, dtype=np.uint64)).view(np.int64)
    return (
        n_members
        + (n_keys - n_members) * _bloom_might_contain(bloom_filter, probe_keys).mean()
    )


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into batches large enough to aggregate efficiently."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(arr.size for arr in buffer) >= _KEYS_PER_TALLY:
            combined, buffer = np.hstack(buffer), []
            yield combined
    if buffer:
        yield np.hstack(buffer)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each token's `key` and count `n`, pre-aggregating within each task before the shuffle."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _coalesce_arrays(
            _hash_tokens(chunk["text"])[0] for chunk in iter_text_chunks(batches)
        ):
            columns = np.unique(tokens, return_counts=True)
            yield from pa.table(list(columns), names=["key", "n"]).to_batches(
                _ROWS_PER_BATCH
            )

    return (
        texts.mapInArrow(pre_aggregate, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_ngrams(
    texts: DataFrame,
    length: int,
    bloom_filter: np.ndarray,
    least: int,
    partition: _CountPartition,
) -> DataFrame:
    """Count the n-grams of the given `length` in `partition` that occur at least `least` times.

    Returns `context`, `suffix`, `n` and `key`. An n-gram's context and suffix occur at least as often
    as it does, so both must pass `bloom_filter`, which holds the frequent (n-1)-grams. Most candidates
    occur only once, so they are shuffled as arrays, one per bucket, rather than as individual rows.
    """

    def extract_candidates(chunk: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = _hash_tokens(chunk["text"])
        *_, subgram_keys, keys = _hash_ngrams(tokens, length)
        ends = np.flatnonzero(
            partition.holds(keys) & (positions_in_group(offsets) >= length - 1)
        )
        ends = ends[_bloom_might_contain(bloom_filter, subgram_keys[ends])]
        ends = ends[_bloom_might_contain(bloom_filter, subgram_keys[ends - 1])]
        return np.stack([subgram_keys[ends - 1], subgram_keys[ends]])

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, suffix in _coalesce_arrays(
            map(extract_candidates, iter_text_chunks(batches))
        ):
            counts = _sum_ngram_counts(context, suffix, np.ones_like(context))
            buckets = partition.buckets(counts.pop("key"))
            starts = run_starts(buckets)
            list_columns = {
                name: to_list_array(values, np.append(starts, len(buckets)))
                for name, values in counts.items()
            }
            table = pa.table({"bucket": buckets[starts], **list_columns})
            yield from table.to_batches(
                1 + len(starts) * _KEYS_PER_BUCKET // (1 + len(buckets))
            )

    def merge_and_filter_counts(bucket: pa.Table) -> pa.Table:
        list_columns = bucket.select(["context", "suffix", "n"]).columns
        counts = _sum_ngram_counts(
            *(pc.list_flatten(column).to_numpy() for column in list_columns)
        )
        return pa.table(counts).filter(counts["n"] >= least)

    schema = (
        "bucket bigint, context array<bigint>, suffix array<bigint>, n array<bigint>"
    )
    by_bucket = texts.mapInArrow(pre_aggregate, schema).groupBy("bucket")
    return by_bucket.applyInArrow(
        merge_and_filter_counts, "context bigint, suffix bigint, n bigint, key bigint"
    )


def _sum_ngram_counts(
    context: np.ndarray, suffix: np.ndarray, n: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the counts of each distinct n-gram and return the results sorted by `key`."""
    keys = _key(context, suffix)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    unique_idx = order[starts]
    sums = np.add.reduceat(n[order], starts)
    return {
        "context": context[unique_idx],
        "suffix": suffix[unique_idx],
        "n": sums,
        "key": keys[unique_idx],
    }


def _smooth_and_prune_contexts(
    prev_level: DataFrame,
    counts: DataFrame,
    depth: int,
    discount: float,
    price: float,
    keep: Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Smooth each context's next-word distribution and prune contexts that fail the BIC test.

    A context is retained if its log-likelihood gain exceeds a penalty of `price` per explicit next word.
    `keep` materializes intermediate results.

    Returns the next level and the weights of its states and their words. A level holds each n-gram's
    `key` and `n`, the model's `prob` of its last word, and the `depth` of the state that predicts it.
    """
    contexts = prev_level.select("key", "n").toDF("context", "n_context")
    suffixes = prev_level.select("key", "prob", "depth").toDF(
        "suffix", "inherited", "suffix_depth"
    )
    ngrams = keep(
        counts.join(suffixes, "suffix").drop("suffix").join(contexts, "context")
    )
    n = F.col("n")
    n_context = F.col("n_context")
    suffix_prob = F.col("inherited")
    discounted_prob = (n - discount) / n_context

    pruned_count = n_context - F.sum(n)
    n_next_words = F.count("*")
    backoff = (
        (pruned_count + discount * n_next_words) / n_context / (1 - F.sum(suffix_prob))
    )
    divergence = F.sum(n * F.log(discounted_prob / suffix_prob)) + pruned_count * F.log(
        backoff
    )
    context_stats = ngrams.groupBy("context", "n_context").agg(
        (divergence > price * n_next_words).alias("is_state"),
        F.log10(backoff).alias("log_backoff"),
        (depth - F.max("suffix_depth")).alias("step"),
    )
    states = keep(context_stats.where("is_state"))

    is_state = F.col("is_state")
    log_backoff = F.col("log_backoff")
    level = keep(
        ngrams.join(states.drop("n_context"), "context", "left").select(
            "key",
            "n",
            F.when(is_state, discounted_prob).otherwise(suffix_prob).alias("prob"),
            F.when(is_state, depth).otherwise(F.col("suffix_depth")).alias("depth"),
            (F.log10(discounted_prob / suffix_prob) - log_backoff).alias("change"),
        )
    )
    word_weights = level.where(F.isnotnull("change")).withColumns(
        _fill_weight_columns(gain=F.col("change"))
    )
    state_weights = states.withColumns(
        _fill_weight_columns(gain=log_backoff, depth=F.col("step"))
    )
    state_weights = state_weights.select("context", "n_context", *_WEIGHTS)
    return level, word_weights.select("key", "n", *_WEIGHTS).union(state_weights)


def _min_broadcast_count(weights: DataFrame, n_shipped: int) -> int:
    """Return the lowest count threshold that selects at most `n_shipped` n-grams."""
    histogram = weights.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts = histogram["n"].to_numpy()
    bin_sizes = histogram["count"].to_numpy()
    return int(counts[bin_sizes.cumsum() > n_shipped].max(initial=0)) + 1


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    frequent_weights: pd.DataFrame,
    rare: np.ndarray,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Sum each text's broadcast weights and list its remaining n-grams that pass the `rare` Bloom filter."""
    weights = {name: frequent_weights[name].to_numpy() for name in _WEIGHTS}
    for chunk in iter_text_chunks(batches):
        tokens, offsets = _hash_tokens(chunk["text"])
        keys = np.column_stack(_hash_ngrams(tokens, max_length)).ravel()
        within_text = (
            positions_in_group(offsets)[:, None] >= np.arange(max_length)
        ).ravel()
        lookup_idx = frequent_weights.index.get_indexer(keys)
        hits = np.flatnonzero(within_text & (lookup_idx >= 0))
        misses = np.flatnonzero(within_text & (lookup_idx < 0))
        rare_idx = misses[_bloom_might_contain(rare, keys[misses])]
        doc_idx, weight_idx = (
            group_indices(np.searchsorted(hits, offsets * max_length)),
            lookup_idx[hits],
        )
        sums = {
            name: np.bincount(doc_idx, values[weight_idx], chunk.num_rows)
            for name, values in weights.items()
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                **{name: values.astype(np.float64) for name, values in sums.items()},
                "rare": to_list_array(
                    keys[rare_idx], np.searchsorted(rare_idx, offsets * max_length)
                ),
            }
        )
