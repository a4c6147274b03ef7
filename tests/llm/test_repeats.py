from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerward.llm.repeats import remove_repeats
from ledgerward.llm.run_length_index import (
    RunLengthIndex,
    encode_symbols,
    build_suffix_array,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

SHORT_TEXTS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4
)


def reference_remove_repeats(rows, min_length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    results = Counter()
    substring_counts = Counter(
        text[i : i + min_length]
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        span_bounds = np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results[
            doc_id,
            len(text),
            tuple(zip(span_bounds[::2], span_bounds[1::2])),
            retained_bytes,
        ] += 1
    return results


def run_remove_repeats(spark, rows, *args) -> Counter:
    result = remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS)
def test_index_stores_run_length_encoded_bwt(texts):
    symbols, _ = encode_symbols(texts)
    suffix_array = sorted(
        range(len(symbols)), key=lambda start: symbols[start:].tolist()
    )
    index = RunLengthIndex.build(symbols)
    assert build_suffix_array(symbols).tolist() == suffix_array
    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbols[start - 1] for start in suffix_array
    ]
    assert all(
        head == 0 or len(list(group)) == 1 for head, group in groupby(index.heads)
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(texts):
    substring_counts = Counter(
        t[a:b] for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)
    )
    expected = [
        sum(substring_counts[t[a:b]] > 1 for b in range(a, len(t) + 1))
        for t in texts
        for a in range(len(t) + 1)
    ]
    symbols, _ = encode_symbols(texts)
    assert (
        np.maximum(*RunLengthIndex.build(symbols).matching_statistics(symbols)).tolist()
        == expected
    )


def test_duplicate_texts_add_few_bwt_runs():
    single_index, duplicated_index = (
        RunLengthIndex.build(encode_symbols([generate_text(1, 300).encode()] * n)[0])
        for n in (1, 30)
    )
    assert len(duplicated_index.heads) < 1.1 * len(single_index.heads)


def test_removes_only_repeats_of_at_least_min_length(spark):
    long, short, self_repeated = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    texts = [
        f"{delimiter}{text}{delimiter}"
        for delimiter in "<>"
        for text in (long[:400], short[:399])
    ]
    texts += [
        f"{self_repeated}|{self_repeated[100:600]}",
        "z" * 400,
        "y" * 401,
        "xw" * 201,
        "abc" * 9000,
        long[500:800],
    ]
    texts += [
        long[800:1000],
        long[500:1000],
        *(replace_random_words(generate_text(4, 3000), seed, 9) for seed in range(3)),
    ]
    assert run_remove_repeats(
        spark, make_document_rows(texts)
    ) == reference_remove_repeats(make_document_rows(texts), 400)


def test_edge_case_rows_match_reference(spark):
    assert run_remove_repeats(
        spark, make_edge_case_rows(), 30
    ) == reference_remove_repeats(make_edge_case_rows(), 30)


def test_skewed_buckets_are_repartitioned_without_losing_matches(spark):
    boilerplate = generate_text(1, 12)
    texts = [
        f"{generate_text(seed, 6)} {boilerplate} {generate_text(seed + 200, 7)}"
        for seed in range(2, 200)
    ]
    rows = make_document_rows(
        [
            *texts,
            *(replace_random_words(boilerplate, seed, 1) for seed in range(100)),
            *[generate_text(0, 30)] * 150,
        ]
    )
    assert run_remove_repeats(spark, rows, 24, 200) == reference_remove_repeats(
        rows, 24
    )


def test_min_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeats(documents(spark, []), 0)
