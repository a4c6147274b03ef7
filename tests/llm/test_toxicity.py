"""The insults in these tests are invented words, and the threats are synthetic."""

import random

import numpy as np
import pytest

from ledgerward.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ledgerward.llm.transducers import FEATURES, Symbol, build_clause_grammar
from ledgerward.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MODEL = ToxicityModel({"gorf": 3.0, "blärg*": 3.0})
LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_clauses_are_scored_rather_than_words(spark):
    cases = {
        "You are a GORF!": True,
        "What a «Blärgish» idea": True,
        "You are not a gorf.": False,
        "He isn’t a gorf": False,
        "She said that he is quite a real gorf": False,
        "I am not sure. Gorf!": True,
        "I will hurt you": True,
        "I will never hurt you": False,
        "Frost can kill the plants": False,
        "The gorfball season starts": False,
    }
    scores = sorted(
        score_toxicity(documents(spark, make_document_rows(cases)), MODEL).collect()
    )
    assert dict(zip(cases, (row.score >= 0.5 for row in scores))) == cases
    assert scores[0].score > scores[5].score and scores[5].worst_clause == "gorf"


def test_compiled_transducer_matches_composed_grammar():
    grammar = build_clause_grammar()
    symbols = random.Random(0).choices(list(Symbol), k=3000)
    state, expected = grammar.start, []
    for symbol in symbols:
        reset_arc = grammar.start, symbol, ()
        state, _, weight = (
            reset_arc if symbol == Symbol.BREAK else grammar.arc(state, symbol)
        )
        expected.append([weight.count(feature) for feature in FEATURES])
    assert (
        np.sum(expected, axis=0).all()
        and grammar.compile().run(np.array(symbols)).tolist() == expected
    )


def test_edge_case_rows_get_base_rate_and_long_texts_are_not_truncated(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 100_000) + ". You gorf", None, None),
    ]
    *non_toxic_rows, toxic_row = (
        score_toxicity(documents(spark, rows), MODEL).orderBy("score").collect()
    )
    assert_same_rows(
        non_toxic_rows,
        [(row[0], MODEL.base_rate, 0, None) for row in make_edge_case_rows()],
    )
    assert toxic_row.worst_clause == "you gorf" and toxic_row.score > 0.9


def test_learns_insults_despite_heavily_duplicated_toxic_text(spark):
    def make_text(seed: int) -> str:
        insult = random.Random(seed).choice(["gorf", f"blärg{generate_text(seed, 1)}"])
        return f"{generate_text(seed, 30)} {insult if seed % 8 == 0 else ''} {generate_text(seed + 5000, 30)}"

    texts = [*map(make_text, range(500)), *[make_text(8)] * 200]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 500)) for doc_id in range(100, 700)
    ]
    labels += [(None, 1), (1, None), (104, 0), (104, 1), (9999, 1)]
    docs = documents(spark, make_document_rows(texts) + make_edge_case_rows())
    model = fit_toxicity(
        docs, with_conflicting_columns(create_local_df(spark, labels, LABEL_SCHEMA))
    )
    assert set(model.insults) == {"gorf", "blärg*"}
    held_out_toxic_df = score_toxicity(docs.filter("doc_id < 100"), model).filter(
        "score >= 0.5"
    )
    assert sorted(row.doc_id for row in held_out_toxic_df.collect()) == list(
        range(0, 100, 8)
    )


def fit_insult_weights(spark, toxic_texts: list[str]) -> dict:
    texts = [*toxic_texts, *(generate_text(seed, 20) for seed in range(30))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return fit_toxicity(
        documents(spark, make_document_rows(texts)),
        create_local_df(spark, labels, LABEL_SCHEMA),
    ).insults


def test_learns_rare_insult_despite_large_vocabulary_in_toxic_texts(spark):
    filler = " ".join(f"w{i}" for i in range(21_000))
    long_texts = [f"gorf {filler} {i}" for i in range(4)]
    assert set(
        fit_insult_weights(spark, [*long_texts, "gorf", "snib a", "snib b", "snib c"])
    ) == {"gorf", "snib"}


def test_duplicate_texts_are_counted_once(spark):
    assert fit_insult_weights(spark, ["gorf a", "gorf b", "gorf c", "teapot"] * 5) == {
        "gorf": pytest.approx(np.log(4))
    }


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_learns_no_insults_from_too_few_labels(spark, labels):
    docs = documents(spark, make_document_rows(["gorf", None]))
    assert (
        fit_toxicity(docs, create_local_df(spark, labels, LABEL_SCHEMA)).insults == {}
    )
