"""Small synthetic corpora for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from ledgerward.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "id",
    "kept",
    "score",
    "part",
    "spans",
    "times",
    "n_words",
    "host",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "ré", "su", "ta", "vo", "zü", "pe", "ri", "do"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=5))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (-7, generate_text(1007, 120), "en", "web")
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\x0b\x0c", "en", None),
        (-4, generate_text(1004, 120_000), None, None),
        (-5, "\U00020bb7" * 3000, "en", "web"),
        (-6, "É\u00a0A \0 a", "", ""),
        (None, generate_text(1008, 90), "en", "web"),
        duplicate_row,
        duplicate_row,
        (-(2**63), generate_text(1009, 70), "en", "web"),
        (-(2**63), generate_text(1010, 80), "en", "web"),
    ]


def make_document_rows(
    texts, lang: str = "en", source: str = "web", first: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


def documents(spark, rows):
    """Create a multi-partition DataFrame of documents with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words_of(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER if lower else {}))


def windows(items, window_size: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(window_size))))
