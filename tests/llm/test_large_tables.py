"""Check that operators return the same rows when their intermediate tables are too large to broadcast."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerward.llm.mixing import mix_sources
from ledgerward.llm.near_duplicates import drop_near_duplicates
from ledgerward.llm.quality import drop_low_quality
from ledgerward.llm.repeats import remove_repeats
from ledgerward.llm.toxicity import fit_toxicity, score_toxicity
from ledgerward.operators.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def score_with_own_labels(docs):
    labels_df = docs.select(
        F.col("doc_id").try_cast("int"), F.col("text").contains("dunce").alias("toxic")
    )
    return score_toxicity(docs, fit_toxicity(docs, labels_df)).withColumn(
        "score", F.round("score", 6)
    )


OPERATORS = [
    drop_near_duplicates,
    drop_low_quality,
    remove_repeats,
    mix_sources,
    score_with_own_labels,
]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    """Run the operators concurrently and return futures of their sorted rows, keyed by (operator, broadcast limit)."""
    # The insults are synthetic test data.
    texts = [
        generate_text(seed, 120) + " dunce" * (seed % 4 == 0) for seed in range(20)
    ]
    rows = (
        make_document_rows([*texts, texts[1], replace_random_words(texts[2], 1, 1)])
        + make_edge_case_rows()
    )

    def run_operator(operator, broadcast_limit: int) -> list[str]:
        session = spark.newSession()
        session.conf.set(BROADCAST_SETTING, str(broadcast_limit))
        docs = documents(session, rows).withColumn(
            "tags", F.create_map(F.lit("lang"), "lang")
        )
        return sorted(map(repr, operator(docs).collect()))

    cases = [
        (operator, broadcast_limit)
        for broadcast_limit in (0, DEFAULT_BROADCAST_BYTES)
        for operator in OPERATORS
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_operator, *case) for case in cases}


@pytest.mark.parametrize("operator", OPERATORS)
def test_shuffle_and_broadcast_joins_give_same_rows(results, operator):
    broadcast_rows = results[operator, DEFAULT_BROADCAST_BYTES].result()
    assert broadcast_rows and results[operator, 0].result() == broadcast_rows
