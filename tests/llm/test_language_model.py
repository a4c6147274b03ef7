import math
import random
import re
import time
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest

from ledgerward.llm import language_model
from ledgerward.llm.language_model import fit_suffix_tree, score_texts
from ledgerward.llm.tables import materialize
from tests.helpers import assert_same_rows, get_physical_plan, to_tuples
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    windows,
    words_of,
)

END_TOKEN = ""


def patterned(seed: int) -> str:
    """Generate random text in which `a b` is followed by `c`, `d b` by `e`, and `f` by `g`."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["a b c", "d b e", "F g", "h", "i", f"rare{rng.randrange(999)}"], k=25
        )
    )


class ReferenceTreeModel:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, least: int):
        sequences = [[*words_of(text), END_TOKEN] for text in texts]
        self.counts = Counter(
            ngram
            for tokens in sequences
            for n in (1, 2, 3, 4)
            for ngram in windows(tokens, n)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(map(len, sequences)) + 0.1 * (len(self.words) + 1)
        counts_by_context = defaultdict(dict)
        self.states = {}
        for ngram, n in self.counts.items():
            if len(ngram) > 1 and n >= least:
                counts_by_context[ngram[:-1]][ngram[-1]] = n
        for context in sorted(counts_by_context, key=len):
            context_count, next_word_counts = (
                self.counts[context],
                counts_by_context[context],
            )
            discounted_probs = {
                word: (n - 0.75) / context_count for word, n in next_word_counts.items()
            }
            lower_order_probs = {
                word: self.probability(context[1:], word) for word in next_word_counts
            }
            backoff = (1 - sum(discounted_probs.values())) / (
                1 - sum(lower_order_probs.values())
            )
            gain = sum(
                n * math.log(discounted_probs[word] / lower_order_probs[word])
                for word, n in next_word_counts.items()
            )
            gain += (context_count - sum(next_word_counts.values())) * math.log(backoff)
            if gain > len(next_word_counts) * math.log(sum(map(len, sequences))) / 2:
                self.states[context] = discounted_probs, backoff

    @cache
    def probability(self, context: tuple, word: str) -> float:
        if not context:
            return (self.counts[word,] + 0.1) / self.total
        discounted_probs, backoff = self.states.get(context, ({}, 1))
        return discounted_probs.get(word) or backoff * self.probability(
            context[1:], word
        )

    def scores(self, text) -> tuple:
        tokens = [*words_of(text), END_TOKEN]
        context_word_pairs = [
            (tuple(tokens[max(i - 3, 0) : i]), word) for i, word in enumerate(tokens)
        ]
        base_score = math.fsum(
            math.log10(self.probability((), word)) for word in tokens
        )
        score = math.fsum(
            math.log10(self.probability(*pair)) for pair in context_word_pairs
        )
        return (
            len(tokens),
            sum((word,) in self.counts for word in tokens),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def training() -> list:
    return [*map(patterned, range(150)), None, ""]


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(documents(spark, make_document_rows(training)))


def test_scores_match_normalized_reference_model(spark, training, tree):
    reference = ReferenceTreeModel(training, least=5)
    rows = make_document_rows(map(patterned, range(140, 170))) + make_edge_case_rows()
    assert (
        ("a", "b") in reference.states
        and ("f",) in reference.states
        and ("h", "f") not in reference.states
    )
    for context in reference.states:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)
    scores_df = score_texts(documents(spark, rows), tree).drop("mean_depth")
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text, *_ in rows]
    )


@pytest.mark.parametrize("n_shipped", [0, 20, 500_000])
def test_joined_and_broadcast_states_give_same_scores(spark, training, tree, n_shipped):
    reference = ReferenceTreeModel(training, least=5)
    rows = make_document_rows([*map(patterned, range(140, 170)), None, "f"])

    def compute_mean_depth(text) -> float:
        words = words_of(text)
        histories = [tuple(words[:end]) for end in range(len(words) + 1)]
        matched_states = [
            [history[-n:] for n in (1, 2, 3) if history[-n:] in reference.states]
            for history in histories
        ]
        return sum(max(map(len, states), default=0) for states in matched_states) / len(
            histories
        )

    expected = [
        (doc_id, *reference.scores(text), compute_mean_depth(text))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(score_texts(documents(spark, rows), tree, n_shipped), expected)


def test_multiple_passes_preserve_all_ngrams_and_rows(spark, training, monkeypatch):
    monkeypatch.setattr(language_model, "_KEYS_FOR_ONE_PASS", 4000)
    reference = ReferenceTreeModel(training, least=5)
    rows = make_document_rows(map(patterned, range(140, 170))) + make_edge_case_rows()
    tree = fit_suffix_tree(documents(spark, make_document_rows(training)))
    scores_df = score_texts(documents(spark, rows), tree, n_shipped=0).drop(
        "mean_depth"
    )
    assert (
        tree.n_tokens > 4000
        and len({Path(file).parent for file in scores_df.inputFiles()}) > 1
    )
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text, *_ in rows]
    )


@pytest.mark.parametrize(
    "hot_texts", [[], ["h " * 5000]], ids=["even keys", "a hot key"]
)
def test_weights_are_reshuffled_only_in_passes_with_a_hot_key(
    spark, training, tree, monkeypatch, hot_texts
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    monkeypatch.setattr(language_model, "_KEYS_FOR_ONE_PASS", 4000)
    monkeypatch.setattr(language_model, "_KEYS_PER_BUCKET", 1000)
    reference, rows = ReferenceTreeModel(training, least=5), make_document_rows(
        [*map(patterned, range(30)), None, "", *hot_texts]
    )
    rows += [rows[0], (None, *rows[1][1:])]
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    scores_df = score_texts(documents(spark, rows), tree, n_shipped=0).drop(
        "mean_depth"
    )
    # In the printed plan, lines on a join's left side have a colon under the join's first letter.
    no_reshuffle_pattern = r"(?m)^([ :]*)\+- \S+ ShuffledHashJoin.*\n(?:\1   :.*\n)+(?:.*Filter.*\n)?.*TableCache"
    assert len(plans) > 2 and sum(
        not re.search(no_reshuffle_pattern, plan) for plan in plans
    ) == len(hot_texts)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text, *_ in rows]
    )


def test_shuffle_files_are_cleaned_up(spark, training):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    docs = documents(spark, make_document_rows(training))
    score_texts(docs, fit_suffix_tree(docs, max_depth=1), n_shipped=0)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before


def test_learns_phrase_seen_five_times_in_millions_of_tokens(spark):
    texts = ["a " * 100_000] * 30 + ["open sesame"] * 5
    tree = fit_suffix_tree(documents(spark, make_document_rows(texts)))
    (row,) = score_texts(
        documents(spark, make_document_rows(["open sesame"])), tree
    ).collect()
    assert row.score == pytest.approx(
        math.log10(5.1 / (tree.n_tokens + 0.5) * (4.25 / 5) ** 2)
    )
    assert row.mean_depth == pytest.approx(2 / 3)


def test_context_raises_held_out_score_and_lowers_reversed_text_score(spark, tree):
    held_out_text = patterned(1000)
    rows = make_document_rows(
        [held_out_text, " ".join(reversed(held_out_text.split()))]
    )
    original_row, reversed_row = sorted(
        score_texts(documents(spark, rows), tree).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        reversed_row.score < original_row.base_score < original_row.score
        and original_row.mean_depth > 1
    )


def test_model_fit_on_empty_corpus_has_empty_vocabulary(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert to_tuples(
        score_texts(documents(spark, make_document_rows(["a b"])), tree)
    ) == [(0, 3, 0, 0.0, 0.0, 0.0)]
