"""The low-quality texts in these tests are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerward.llm.quality import evaluate_quality
from ledgerward.llm.robust import (
    RobustFitConfig,
    chi_square_quantile,
    fit_robust_covariance,
)
from ledgerward.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    windows,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 50 or 2 * n_repeated > len(words)


def table_like(seed: int) -> str:
    return generate_text(seed, 90).replace(" ", " | ")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    repeated = generate_text(5, 25)
    boundary_texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        *(f"{repeated} {generate_text(6, n)} {repeated}" for n in (50, 49)),
    ]
    return [
        *make_document_rows([generate_text(seed, 60 + seed) for seed in range(200)]),
        *make_document_rows(
            [
                table_like(1),
                generate_text(2, 90).upper(),
                generate_text(3, 90).replace(" ", "!! "),
            ],
            first=200,
        ),
        *make_document_rows([table_like(1)] * 300, first=300),
        *make_document_rows(map(table_like, range(55)), source="tables", first=600),
        *make_document_rows(
            [generate_text(7, 90), table_like(8)], source="tiny", first=700
        ),
        *make_document_rows(
            [generate_text(7, 90), table_like(8)], lang="rare", first=800
        ),
        *make_document_rows(
            [*boundary_texts, "a\n\na\n \n \na \na", "a a a a", "a b c A b c"],
            first=900,
        ),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def verdicts(spark, rows) -> list:
    return evaluate_quality(documents(spark, rows)).collect()


def test_quality_metrics_match_reference(rows, verdicts):
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(row[0], *reference_quality_metrics(row[1])) for row in rows],
    )
    assert not any(row.kept for row in verdicts if row.base_failed)


@pytest.mark.parametrize(
    ("ids", "kept"),
    [
        pytest.param([*range(200), 901, -7, None], True, id="prose"),
        pytest.param(range(200, 203), False, id="junk"),
        pytest.param(range(300, 600), False, id="junk in the majority by copies"),
        pytest.param(range(600, 655), True, id="usual for its source"),
        pytest.param(
            [700, 800, 801], True, id="usual for its language, or too few to tell"
        ),
        pytest.param([701], False, id="judged with its language"),
    ],
)
def test_outliers_are_detected_per_group(verdicts, ids, kept):
    assert {row.kept for row in verdicts if row.doc_id in ids} == {kept}


def test_rejects_text_with_mostly_duplicate_short_lines(spark):
    words = generate_text(300, 240).split()
    lines = [" ".join(words[start : start + 20]) for start in range(0, 240, 20)] + [
        "kalomi nesu tavodo"
    ] * 20
    rows = make_document_rows(
        ["\n".join(lines), *(generate_text(seed, 60 + seed) for seed in range(200))]
    )
    repetitive_row, *normal_rows = sorted(
        evaluate_quality(documents(spark, rows)).collect()
    )
    assert (
        repetitive_row.n_dup_lines,
        repetitive_row.n_repeat_words,
        repetitive_row.base_failed,
    ) == (19, 60, False)
    assert not repetitive_row.kept and all(row.kept for row in normal_rows)


def test_robust_fit_ignores_20_percent_outliers_in_multi_partition_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    groups = {
        1: inliers,
        2: np.vstack([inliers, rng.normal([12, -12], 0.5, (1000, 2))]),
        3: inliers[:1],
    }
    points = [
        (group, point) for group, matrix in groups.items() for point in matrix.tolist()
    ]
    config = RobustFitConfig([1e-3, 1e-3], part_points=500)
    estimates_df = fit_robust_covariance(
        create_local_df(spark, points, "group bigint, point array<double>"), config
    )
    clean, contaminated, singleton = sorted(estimates_df.collect())

    whitener = np.reshape(clean.whitener, (2, 2))
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, rel=0.12)
    distances = np.square(
        (groups[2] - contaminated.centre) @ np.reshape(contaminated.whitener, (2, 2)).T
    ).sum(axis=1)
    support = np.argsort(distances)[:3750]
    assert support.max() < 4000 and contaminated.centre == pytest.approx(
        groups[2][support].mean(axis=0), abs=0.02
    )
    assert (contaminated.n_points, singleton.centre) == (
        5000,
        pytest.approx(inliers[0]),
    )


def test_chi_square_quantile():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.005)
