"""Quality rules: reject documents whose statistics are outliers for their language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.robust import (
    RobustFitConfig,
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from ledgerward.llm.tables import (
    document_key,
    materialize,
    scratch_tables,
    utf8_bytes,
    join_decisions,
)
from ledgerward.llm.texts import (
    Spans,
    TextBuffer,
    count_by_group,
    iter_text_chunks,
    mix64,
    group_indices,
    window_hashes,
)
from ledgerward.operators.joins import lookup_join

# Byte pattern for each count column. Code points are counted as bytes minus UTF-8 continuation bytes.
_BYTE_COUNT_PATTERNS = {
    "n_symbols": rb"[#*$%&|<>]",
    "n_capitals": rb"[A-Z]",
    "n_digits": rb"[0-9]",
    "n_marks": rb"[!?.,;:]",
    "n_continuations": rb"[\x80-\xBF]",
}
_COUNT_COLUMNS = (
    "n_words",
    "word_bytes",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_BYTE_COUNT_PATTERNS,
)

# (numerator, denominator, std floor). The floor is the benign variation in the ratio's arcsine square root.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.02),
    ("n_capitals", "word_chars", 0.04),
    ("n_digits", "word_chars", 0.06),
    ("n_marks", "word_chars", 0.03),
    ("n_dup_lines", "n_lines", 0.13),
    ("n_repeat_words", "n_words", 0.12),
)
_LOG_WORD_LENGTH_FLOOR = 0.06


@dataclass(frozen=True)
class QualityRules:
    """Two fixed thresholds and the outlier detection settings.

    A document is an outlier if its tail probability under the fitted normal distribution is below
    `tail`. A group with fewer than `min_group` distinct points falls back to the fit for its language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-9
    support: float = 0.75
    min_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics and a verdict for each row of `doc_id`, `text`, `lang` and `source`.

    `base_failed` is true if a fixed threshold is violated, which includes null and empty texts.
    `distance` is the Mahalanobis distance from the robust centre of the documents that pass those
    thresholds. `kept` is false for both threshold failures and outliers.

    A null language or source forms its own group. If a language is too small to fit, the distance is
    null and only the thresholds apply. Feature vectors are deduplicated before fitting, so duplicates
    cannot dominate a group; they all get the same verdict. IDs may be null or duplicated, and texts
    are never truncated. Empty input gives empty output, and other columns are ignored.
    """
    return _compute_verdicts(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected = (
        _compute_verdicts(docs, rules)
        .where(~F.col("kept"))
        .select("key", "kept")
        .distinct()
    )
    return (
        join_decisions(docs, document_key(), rejected, "left")
        .where(F.isnull("kept"))
        .select("row.*")
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"),
        F.xxhash64("lang", F.isnull("lang"), "source").alias("own_group"),
        F.xxhash64("lang").alias("language_group"),
        utf8_bytes("text"),
    )
    schema = (
        texts.drop("text")
        .withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("bigint")))
        .schema
    )
    std_floors = [*(floor for _, _, floor in _RATIO_FEATURES), _LOG_WORD_LENGTH_FLOOR]
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    with scratch_tables(docs.sparkSession, "quality") as save_scratch:
        word_chars = F.col("word_bytes") - F.col("n_continuations")
        stats = texts.mapInArrow(_compute_text_stats, schema).withColumn(
            "word_chars", word_chars
        )
        features = save_scratch(
            stats.withColumns({"base_failed": base_failed, "point": _feature_vector()})
        )
        group_col = F.explode(F.array("own_group", "language_group")).alias("group")
        points = save_scratch(
            features.where(~F.col("base_failed")).select(group_col, "point").distinct()
        )
        estimates = fit_robust_covariance(
            points, RobustFitConfig(std_floors, rules.support)
        )
        estimates = estimates.where(F.col("n_points") >= rules.min_group)

        fitted_groups = estimates.select(F.col("group").alias("own_group"), "group")
        with_group = lookup_join(features, fitted_groups, ["own_group"], "left")
        with_group = with_group.withColumn(
            "group", F.coalesce("group", "language_group")
        )
        with_estimates = lookup_join(with_group, estimates, ["group"], "left")
        max_distance = chi_square_quantile(1 - rules.tail, len(std_floors)) ** 0.5
        is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
        return materialize(
            with_estimates.withColumn(
                "distance", F.sqrt(squared_mahalanobis(len(std_floors)))
            ).select(
                "key",
                "key.doc_id",
                *(
                    "n_words",
                    "word_chars",
                    "n_symbols",
                    "n_dup_lines",
                    "n_repeat_words",
                    "base_failed",
                ),
                (~F.col("base_failed") & ~is_outlier).alias("kept"),
                "distance",
            )
        )


def _feature_vector() -> Column:
    """Build the feature array by applying variance-stabilising transforms to the text statistics."""

    def ratio(num: str, denom: str) -> Column:
        return F.col(num) / F.greatest(denom, F.lit(1))

    features = (
        F.asin(F.sqrt(F.least(ratio(num, denom), F.lit(1.0))))
        for num, denom, _ in _RATIO_FEATURES
    )
    return F.array(*features, F.log1p(ratio("word_chars", "n_words")))


def _compute_text_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = TextBuffer(chunk["text"])
        words, lines = texts.words(), texts.lines()
        has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
            words.starts, lines.starts
        )
        is_duplicate = _scope_hashes_by_text(texts.hashes(lines), lines).duplicated()
        counts = {
            "n_words": np.diff(words.bounds),
            "word_bytes": np.diff(
                np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
            ),
            "n_lines": count_by_group(has_word, lines.bounds),
            "n_dup_lines": count_by_group(has_word & is_duplicate, lines.bounds),
            "n_repeat_words": count_by_group(
                _in_repeated_trigram(texts, words), words.bounds
            ),
            **{
                name: texts.count(pattern)
                for name, pattern in _BYTE_COUNT_PATTERNS.items()
            },
        }
        metadata = chunk.drop_columns("text")
        yield pa.record_batch(
            [*metadata.columns, *counts.values()],
            names=[*metadata.column_names, *counts],
        )


def _in_repeated_trigram(texts: TextBuffer, words: Spans) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    trigram_hashes, is_complete = window_hashes(texts.hashes(words), words.bounds, 3)
    is_repeated = is_complete & _scope_hashes_by_text(trigram_hashes, words).duplicated(
        keep=False
    )
    return is_repeated | np.roll(is_repeated, 1) | np.roll(is_repeated, 2)


def _scope_hashes_by_text(hashes: np.ndarray, spans: Spans) -> pd.Index:
    """Combine each hash with its text's index, so hashes only match within the same text."""
    return pd.Index(mix64(hashes) + group_indices(spans.bounds).view(np.uint64))
