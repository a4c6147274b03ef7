from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerward.llm.hamming import (
    SignatureLayout,
    find_candidate_blocks,
    assign_lsh_buckets,
)
from ledgerward.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from ledgerward.llm.tables import materialize
from tests.helpers import assert_same_rows, reference_components, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    windows,
    words_of,
)


def reference_near_duplicates(rows, shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        shingle_sets.append(
            (doc_id, set(windows(words, min(shingle_words, len(words)))))
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    component_ids = {
        doc_id: min(members) for doc_id, members in reference_components(edges).items()
    }
    labelled = [
        (i, len(shingles), component_ids.get(i, i) if shingles else i)
        for i, shingles in shingle_sets
    ]
    return [
        (doc_id, size, component, component == doc_id)
        for doc_id, size, component in labelled
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_text = generate_text(1, 150)
    words = generate_text(2, 400).split()
    near_threshold_texts = [
        replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(90)
    ]
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    boundary_texts = [" ".join(generate_text(3, 13).split()[:n]) for n in (13, 11, 9)]
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "a b c d",
        "a b c",
        "É",
        "é",
        "x x x x x x",
        "x x x x",
    ]
    texts = [
        *near_threshold_texts,
        *[base_text] * 60,
        *overlapping_texts,
        *boundary_texts,
        *short_texts,
    ]
    return (
        make_document_rows(texts)
        + make_document_rows([None, ""], first=4)
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "block_documents", [2, 128], ids=["many blocks and tiles", "few blocks"]
)
def test_components_match_all_pairs_reference(spark, rows, block_documents):
    config = SimilarityConfig(shingle_words=4, block_documents=block_documents)
    assert_same_rows(
        near_duplicate_components(documents(spark, rows), config),
        reference_near_duplicates(rows, 4),
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 150)
    rows = make_document_rows(
        [text, replace_random_words(text, 1, 1), text.upper()[:40], None, None]
    ) + make_document_rows([text])
    rows += [(None, text, None, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df, [(*rows[i], *CONFLICTING_COLUMNS) for i in (0, 2, 3, 4, 6)]
    )


@pytest.mark.parametrize(
    "layout", [SignatureLayout(3, 4, 2, 1), SignatureLayout(2, 8, 1, 2)]
)
def test_join_finds_exactly_the_pairs_within_hamming_radius(spark, layout):
    symbols = np.random.default_rng(0).integers(
        0, 2**layout.symbol_bits, (70, layout.n_symbols)
    )
    signatures_df = spark.createDataFrame(
        pa.table({"id": range(70), "signature": layout.pack(symbols)})
    )
    bucketed_df = assign_lsh_buckets(signatures_df, layout, materialize).join(
        signatures_df, "id"
    )
    singleton_exprs = [
        "id AS block",
        "id AS component",
        "true AS is_stray",
        "1 AS size",
        "1 AS largest_partner",
    ]
    candidates = to_tuples(
        find_candidate_blocks(
            bucketed_df.selectExpr("*", *singleton_exprs), layout, tile_side=3
        )
    )
    pairs = combinations(range(70), 2)
    expected = {
        (a, b) for a, b in pairs if (symbols[a] != symbols[b]).sum() <= layout.radius
    }
    assert (
        len(expected) > 20 and {tuple(sorted(pair)) for pair in candidates} == expected
    )


def test_rejects_chunks_wider_than_63_bits():
    with pytest.raises(ValueError, match="63"):
        SignatureLayout(chunk_symbols=8, symbol_bits=8)
