"""Temperature sampling: weight sources by a power of their token shares and sample a corpus to match."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.llm.tables import (
    document_key,
    materialize,
    scratch_tables,
    utf8_bytes,
    join_decisions,
)
from ledgerward.llm.texts import TextBuffer, iter_text_chunks
from ledgerward.operators.joins import lookup_join
from ledgerward.operators.ordering import running_totals
from ledgerward.workspace import Stored, store

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Mixture:
    """Settings for sampling `budget` times the corpus's tokens, with normalised weights `share ** exponent`.

    The exponent is the largest value, up to 1, at which the entropy of the weights is at least
    `min_entropy` times that of uniform weights. It is then increased if needed so that no source is
    read more than `max_epochs` times. Each source is permuted in blocks of about `block_tokens` tokens.

    Tokens are words, unless `tokenizer` is set to the local path of a `tokenizers` definition file.
    """

    min_entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0
    tokenizer: str | None = None

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot exceed max_epochs"
            )


def solve_exponent(sizes: np.ndarray, n_sources: np.ndarray, mixture: Mixture) -> float:
    """Find the sampling exponent by bisection, given a histogram of source sizes in tokens."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def meets_min_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= mixture.min_entropy * math.log(n_sources.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (
            mixture.budget
            * (n_sources @ sizes)
            * (compute_weights(exponent) / sizes).max()
            <= mixture.max_epochs
        )

    return (
        max(_bisect(meets_min_entropy, 0.0, 1.0), _bisect(within_max_epochs, 1.0, 0.0))
        if len(sizes)
        else 1.0
    )


def plan_mixture(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return a sampling plan with one row for each time a document is sampled.

    Reads `doc_id`, `text` and `source`. Returns `doc_id`, `source`, `n_tokens`, `epoch`, `position`,
    the source's `weight` and the `exponent`. Each epoch reads a source's blocks in a new order, until
    its token budget is met to within half a document. `position` is the fraction of that budget used
    so far; sorting by it interleaves the sources in proportion to their weights. The result is
    deterministic for a given input and seed.

    Token counts include an end-of-document token, so null and empty texts count as one token.
    Documents are never truncated. A null source is treated like any other source. Ids may be null,
    and rows are deduplicated on the three input columns. Empty input gives empty output, and other
    columns are ignored.
    """
    return (
        _sample_documents(docs, mixture)
        .select("key.document.doc_id", "key.source", "*")
        .drop("key")
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each row, with all its columns, as many times as `plan_mixture` samples its document."""
    sample_counts = (
        _sample_documents(docs, mixture)
        .groupBy("key")
        .agg(F.count("*").cast("int").alias("times"))
    )
    return join_decisions(docs, _document_source_key(), sample_counts).select(
        F.inline(F.array_repeat("row", F.col("times")))
    )


def _document_source_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value between `feasible` and `target` closest to `target` that satisfies a monotone predicate."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    texts = docs.select(_document_source_key().alias("key"), utf8_bytes("text"))
    seed = F.lit(mixture.seed)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, n_tokens bigint"
    count_tokens = _make_token_counter(mixture.tokenizer)
    with scratch_tables(docs.sparkSession, "mixing") as checkpoint:
        token_counts = checkpoint(
            texts.mapInArrow(count_tokens, schema).distinct()
        ).select("*", "key.source")
        sources = store(_compute_source_weights(token_counts, mixture))
        block_id = F.pmod(
            F.xxhash64(seed, "key"), F.ceil(F.col("size") / mixture.block_tokens)
        )
        block = F.struct("source", block_id.alias("no")).alias("block")
        doc_blocks = lookup_join(token_counts, sources, ["source"]).select(
            "key", "n_tokens", block
        )

        block_window = Window.partitionBy("block", "epoch").orderBy(
            F.xxhash64(seed, "epoch", "key"), "key"
        )
        midpoint = (
            F.col("before")
            + F.sum("n_tokens").over(block_window)
            - F.col("n_tokens") / 2
        )
        doc_epochs = doc_blocks.join(
            _plan_block_epochs(doc_blocks, sources, seed), "block"
        )
        sampled = doc_epochs.withColumn("position", midpoint / F.col("budget")).filter(
            F.col("position") < 1
        )
        return materialize(
            sampled.select("key", "n_tokens", "epoch", "position", "weight", "exponent")
        )


def _plan_block_epochs(
    doc_blocks: DataFrame, sources: Stored, seed: Column
) -> DataFrame:
    """Return each `block` and `epoch` that starts within its source's budget, with its token offset in `before`."""
    blocks = (
        doc_blocks.groupBy("block")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("*", "block.source")
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("budget") / F.col("size")) - 1).cast("int")
    )
    block_epochs = lookup_join(blocks, sources, ["source"]).withColumn(
        "epoch", F.explode(epochs)
    )
    sort_order = [
        F.asc("epoch"),
        F.xxhash64(seed, "epoch", "block").asc(),
        F.asc("block"),
    ]
    cumulative = running_totals(block_epochs, ["source"], sort_order, ["tokens"])
    start_offset = F.col("tokens_so_far") - F.col("tokens")
    return cumulative.withColumn("before", start_offset).filter(
        start_offset < F.col("budget")
    )


def _compute_source_weights(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's `size` and `budget` in tokens, its `weight` and the `exponent`."""
    sources = token_counts.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    # Safe to collect: n tokens give fewer than sqrt(2 n) distinct sizes, regardless of the number of sources.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, n_sources = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    exponent = solve_exponent(sizes, n_sources, mixture)
    weight = F.try_divide(
        F.pow("size", exponent), F.lit(float(n_sources @ sizes**exponent))
    )
    budget = weight * float(mixture.budget * n_sources @ sizes)
    return sources.withColumns(
        {"weight": weight, "budget": budget, "exponent": F.lit(exponent)}
    )


def _make_token_counter(tokenizer_path: str | None) -> Callable:
    """Build a token-counting function for `mapInArrow`.

    The closure captures the tokenizer definition, so executors do not need a copy of the file.
    """
    tokenizer_json = tokenizer_path and Path(tokenizer_path).read_text(encoding="utf-8")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_json:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        for chunk in iter_text_chunks(batches):
            if tokenizer_json:
                texts = (
                    text.decode(errors="replace") for text in chunk["text"].to_pylist()
                )
                counts = np.array(
                    [
                        len(tokenizer.encode(text, add_special_tokens=False))
                        for text in texts
                    ]
                )
            else:
                counts = np.diff(TextBuffer(chunk["text"]).words().bounds)
            yield pa.record_batch({"key": chunk["key"], "n_tokens": counts + 1})

    return count_tokens
