"""The benchmark items in these tests are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerward.llm.decontamination import decontaminate, find_contamination
from ledgerward.llm.suffix_automaton import SuffixAutomaton
from ledgerward.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    windows,
    with_conflicting_columns,
    words_of,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def reference_contamination(text, items, window_size: int) -> tuple:
    words = words_of(text, WORD)
    matched_positions = set()
    matched_ids = set()
    ngrams_by_width = {width: windows(words, width) for width in range(window_size + 1)}
    for item_id, item_text in items:
        width = min(window_size, len(words_of(item_text, WORD)))
        item_ngrams = set(windows(words_of(item_text, WORD), width))
        starts = [
            start
            for start, ngram in enumerate(ngrams_by_width[width])
            if ngram in item_ngrams
        ]
        matched_positions.update(
            start + offset for start in starts for offset in range(width)
        )
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
    return len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    substrings = {
        item[a:b]
        for item in items
        for a in range(len(item))
        for b in range(len(item) + 1)
    } | {""}
    ends = range(1, len(text) + 1)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in substrings)
        for end in ends
    ]
    assert [length for _, length in SuffixAutomaton(items).stream(text)] == expected


@pytest.mark.parametrize(
    ("shortest", "automaton_bytes"),
    [(1, 1 << 20), (3, 150), (5, 1 << 20)],
    ids=["one-word items", "several passes", "whole windows"],
)
def test_contamination_matches_brute_force_ngram_search(
    spark, shortest, automaton_bytes
):
    rng = random.Random(shortest)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbé1") + rng.choice([" ", "-", "_\n"]) for _ in range(n_words)
        )

    items = [
        (item_id, make_random_text(shortest + item_id % 8)) for item_id in range(16)
    ]
    items += [
        (None, make_random_text(7)),
        (20, None),
        (21, "?!"),
        items[5],
        (5, make_random_text(6)),
        (100, items[2][1]),
    ]
    rows = (
        make_document_rows(make_random_text(rng.randrange(30)) for _ in range(200))
        + make_edge_case_rows()
    )
    contamination_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 5, automaton_bytes
    )
    assert_same_rows(
        contamination_df.drop("spans"),
        [(row[0], *reference_contamination(row[1], items, 5)) for row in rows],
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    question = "Wie größ is the sum of 2, 3 and 4 in all"
    filler = generate_text(1, 60)
    texts = [
        f"{filler} «{filler}: {question.replace('is', 'IS')}? End",
        f"So: {question}",
        filler,
        None,
        "",
    ]
    cleaned_df = decontaminate(
        documents(spark, make_document_rows(texts)),
        make_benchmark_df(spark, [(1, question)]),
    )
    expected = {0: f"{filler} «{filler}: \n? End", 2: filler, 3: None, 4: ""}
    assert_same_rows(
        cleaned_df,
        [(*row, "en", "web", *CONFLICTING_COLUMNS) for row in expected.items()],
    )


def test_empty_benchmark_yields_no_matches(spark):
    contamination_df = find_contamination(
        documents(spark, make_document_rows(["a b"])), make_benchmark_df(spark, [])
    )
    assert_same_rows(contamination_df, [(0, 2, 0, [], [])])
