"""Detect and remove benchmark text in training documents, using a suffix automaton of the items.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A *window* is an
n-gram of `window` words from an item, or the entire item if it is shorter. A document word is a
*hit* if it is covered by an occurrence of a window.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.suffix_automaton import SuffixAutomaton
from ledgerward.llm.tables import materialize, pack_row, utf8_bytes, replace_spans
from ledgerward.llm.texts import (
    ALPHANUMERIC,
    Spans,
    TextBuffer,
    iter_text_chunks,
    merge_ranges,
    window_hashes,
)
from ledgerward.operators.ordering import running_totals

_AUTOMATON_BYTES = 1 << 20
_FINDING_DEFAULTS = {
    "n_words": "0L",
    "n_hit": "0L",
    "spans": "cast(array() AS array<struct<start: int, end: int>>)",
    "item_ids": "cast(array() AS array<string>)",
}


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each document.

    `docs` needs `doc_id` and `text`, and `items` needs `item_id` and `text`; other columns are
    ignored. `spans` holds the UTF-8 byte ranges of the matches, and `item_ids` the ids of the items
    with a matching window, as sorted strings. A null text in either input has no words. An item
    with a null id produces hits but is not listed, and duplicate items count once. Document ids may
    be null or duplicated, since each row is scanned independently and in full. Empty input produces
    empty output.

    Each automaton holds up to `automaton_bytes` of item text, plus at most one more item. A larger
    benchmark requires multiple passes over the documents.
    """
    return _scan_for_contamination(
        docs.select("doc_id", utf8_bytes("text")), items, window, automaton_bytes
    ).drop("text")


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.2,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Replace each span of `text` found by `find_contamination` with a newline.

    A document is dropped if the fraction of its words that are hits exceeds `max_coverage`. Other
    columns are unchanged, as are texts with no hits, including null texts.
    """
    packed = docs.select(pack_row(docs), utf8_bytes("text"))
    packed = packed.withColumn(
        "row", F.col("row").withField("text", F.when(F.isnotnull("row.text"), ""))
    )
    scanned = _scan_for_contamination(packed, items, window, automaton_bytes)
    retained = scanned.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    cleaned_text = F.when(F.isnotnull("row.text"), replace_spans("text", "spans", "\n"))
    return retained.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan_for_contamination(
    df: DataFrame, items: DataFrame, window: int, automaton_bytes: int
) -> DataFrame:
    """Add the contamination columns to `df`, whose `text` column must hold UTF-8 bytes."""
    if window < 1:
        raise ValueError("a window has at least one word")
    df = df.withColumns(
        {name: F.expr(default) for name, default in _FINDING_DEFAULTS.items()}
    )
    for pass_index, item_chunk in enumerate(_iter_item_chunks(items, automaton_bytes)):
        df = materialize(df) if pass_index else df
        df = df.mapInArrow(
            _ContaminationMatcher(item_chunk, window).scan, df.schema.toNullable()
        )
    return df


def _iter_item_chunks(items: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Lazily collect the distinct items in chunks of about `chunk_bytes`. Yields at least one chunk."""
    distinct_items = items.select(
        F.col("item_id").cast("string"), utf8_bytes("text")
    ).distinct()
    with_size = distinct_items.withColumn(
        "size", F.length("text") + F.lit(1).cast("bigint")
    )
    with_totals = running_totals(
        with_size, [], [F.asc("item_id"), F.asc("text")], ["size"]
    )
    chunk_id_col = F.floor((F.col("size_so_far") - F.col("size")) / chunk_bytes)
    for chunk_id in range((with_totals.agg(F.max(chunk_id_col)).first()[0] or 0) + 1):
        yield with_totals.where(chunk_id_col == chunk_id).select(
            "item_id", "text"
        ).toArrow()


class _ContaminationMatcher:
    """Suffix automaton over a chunk of items, with an index of the windows that end at each state."""

    def __init__(self, items: pa.Table, window: int):
        texts = TextBuffer(items["text"], lower_ascii=True)
        words = texts.words(ALPHANUMERIC)
        tokenized_items = [
            _extract_phrases(texts, words, start, stop)
            for start, stop in pairwise(words.bounds)
        ]
        self.automaton = SuffixAutomaton(tokenized_items)

        self.windows = defaultdict(set)
        self.window_words = {}
        for item_id, item_words in zip(
            items["item_id"].to_pylist(), tokenized_items, strict=True
        ):
            self._file_windows(item_id, item_words, min(window, len(item_words)))
        self.next_window = [0] * len(self.automaton.links)
        for state in self.automaton.shortest_first():
            link = self.automaton.links[state]
            self.next_window[state] = (
                link if link in self.windows else self.next_window[link]
            )

        self.shortest = min(self.window_words.values(), default=window)
        self.probe_words = min(self.shortest, 3)
        probe_hashes, is_complete = window_hashes(
            texts.hashes(words), words.bounds, self.probe_words
        )
        self.probes = pd.Index(np.unique(probe_hashes[is_complete]))

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge this automaton's matches into each row's results from earlier passes."""
        for chunk in iter_text_chunks(batches):
            texts = TextBuffer(chunk["text"], lower_ascii=True)
            words = texts.words(ALPHANUMERIC)
            spans = [
                [(span["start"], span["end"]) for span in row]
                for row in chunk["spans"].to_pylist()
            ]
            item_ids = [set(row) for row in chunk["item_ids"].to_pylist()]
            for row, start, stop in self._stretches(texts, words):
                starts, ends = (
                    (offsets[start:stop] - texts.bounds[row]).tolist()
                    for offsets in words[:2]
                )
                for last_index, state in self._occurrences(
                    _extract_phrases(texts, words, start, stop)
                ):
                    spans[row].append(
                        (
                            starts[last_index - self.window_words[state] + 1],
                            ends[last_index],
                        )
                    )
                    item_ids[row] |= self.windows[state]
            spans = list(map(merge_ranges, spans))
            n_hit = np.zeros(chunk.num_rows, np.int64)
            for row in np.flatnonzero(list(map(len, spans))):
                offsets = texts.bounds[row] + np.array(spans[row])
                n_hit[row] = np.diff(np.searchsorted(words.starts, offsets)).sum()
            findings = (
                np.diff(words.bounds),
                n_hit,
                spans,
                [sorted(ids - {None}) for ids in item_ids],
            )
            for name, values in zip(_FINDING_DEFAULTS, findings, strict=True):
                field_index = chunk.schema.get_field_index(name)
                chunk = chunk.set_column(
                    field_index, name, pa.array(values, chunk.schema[field_index].type)
                )
            yield chunk

    def _file_windows(
        self, item_id: str | None, item_words: list[bytes], n_words: int
    ) -> None:
        """Slide a window over an item and record the item id at each window's automaton state."""
        automaton, state = self.automaton, 0
        for n_read, word in enumerate(item_words, start=1):
            state = automaton.moves[state][word]
            while automaton.longest[automaton.links[state]] >= n_words:
                state = automaton.links[state]
            if n_read >= n_words:
                self.windows[state].add(item_id)
                self.window_words[state] = n_words

    def _stretches(
        self, texts: TextBuffer, words: Spans
    ) -> Iterator[tuple[int, int, int]]:
        """Return the row index and word range of each candidate region long enough to match a window.

        This is a prefilter: short n-grams outside these regions occur in no item, so the automaton
        can skip them.
        """
        probe_hashes, is_complete = window_hashes(
            texts.hashes(words), words.bounds, self.probe_words
        )
        matches = np.flatnonzero(
            is_complete & (self.probes.get_indexer(probe_hashes) >= 0)
        )
        rows = np.searchsorted(words.bounds, matches, "right") - 1
        run_bounds = np.flatnonzero(np.diff(matches + rows, prepend=-2, append=-2) != 1)
        n_words = np.diff(run_bounds) + self.probe_words - 1
        run_starts = run_bounds[:-1][n_words >= self.shortest]
        n_words = n_words[n_words >= self.shortest]
        return zip(
            rows[run_starts],
            matches[run_starts],
            matches[run_starts] + n_words,
            strict=True,
        )

    def _occurrences(self, region_words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the last word's index and the automaton state for each matching window."""
        for last_index, (state, match_length) in enumerate(
            self.automaton.stream(region_words)
        ):
            if self.window_words.get(state, match_length + 1) > match_length:
                state = self.next_window[state]
            while state:
                yield last_index, state
                state = self.next_window[state]


def _extract_phrases(
    texts: TextBuffer, words: Spans, start: int, stop: int
) -> list[bytes]:
    byte_ranges = zip(
        words.starts[start:stop].tolist(), words.ends[start:stop].tolist(), strict=True
    )
    return [texts.raw[byte_start:byte_end] for byte_start, byte_end in byte_ranges]
