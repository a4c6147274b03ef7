from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from ledgerward.llm.mixing import Mixture, mix_sources, plan_mixture, solve_exponent
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)

SIZES = np.array([9000.0, 400.0, 100.0])
N_SOURCES = np.array([1.0, 2.0, 2.0])
MIXTURE = Mixture(min_entropy=0.9, max_epochs=5.0, block_tokens=300, seed=3)


def compute_weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, N_SOURCES.astype(int)) ** exponent
    return powers / powers.sum()


def test_exponent_meets_min_entropy():
    weights = compute_weights(
        solve_exponent(SIZES, N_SOURCES, Mixture(min_entropy=0.8, max_epochs=99))
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(5))


def test_max_epochs_takes_precedence_over_min_entropy():
    weights = compute_weights(
        solve_exponent(
            SIZES, N_SOURCES, Mixture(min_entropy=1, max_epochs=3, budget=0.5)
        )
    )
    assert weights[-1] * 5000 / 100 == pytest.approx(3)


def test_balanced_or_single_sources_are_not_reweighted():
    assert solve_exponent(SIZES, N_SOURCES, Mixture(min_entropy=0.1)) == 1
    assert solve_exponent(SIZES[:1], N_SOURCES[:1], Mixture()) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        Mixture(budget=3, max_epochs=2)


def test_each_source_fills_its_token_budget_in_shuffled_epochs(spark):
    sources = ["hot"] * 700 + ["mid"] * 150 + [None] * 50
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    plan = (
        plan_mixture(documents(spark, rows), MIXTURE).toPandas().sort_values("position")
    )
    total_tokens = sum(len(words_of(row[1])) + 1 for row in rows)
    for _, sampled in plan.groupby("source", dropna=False):
        budget = sampled.weight.iloc[0] * total_tokens
        doc_counts = sampled.doc_id.value_counts()
        assert sampled.n_tokens.sum() == pytest.approx(budget, abs=13)
        midpoints = sampled.n_tokens.cumsum() - sampled.n_tokens / 2
        assert list(midpoints / budget) == pytest.approx(list(sampled.position))
        assert (
            doc_counts.max() - doc_counts.min() <= 1
            and sampled.epoch.is_monotonic_increasing
        )
    first_epoch, second_epoch = (
        plan[plan.source.isna() & (plan.epoch == epoch)].doc_id.tolist()
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(850, 900))

    mixed_df = mix_sources(documents(spark, rows[::-1]).repartition(5), MIXTURE)
    assert_same_rows(
        mixed_df, [(*rows[doc_id], *CONFLICTING_COLUMNS) for doc_id in plan.doc_id]
    )


def test_two_full_epochs_include_each_edge_case_document_twice(spark):
    plan = plan_mixture(
        documents(spark, make_edge_case_rows()), Mixture(min_entropy=0, budget=2)
    ).collect()
    expected = {
        (doc_id, source, len(words_of(text)) + 1): 2
        for doc_id, text, _, source in make_edge_case_rows()
    }
    assert Counter(row[:3] for row in plan) == expected


def test_token_counts_ignore_tokenizer_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    mixture = Mixture(tokenizer=f"{tmp_path}/tokenizer.json")
    plan = plan_mixture(documents(spark, make_document_rows(["ababba", None])), mixture)
    assert_same_rows(plan.select("doc_id", "n_tokens"), [(0, 5), (1, 1)])
