"""Toxicity scoring with a weighted clause grammar.

Insult terms are learned from labelled documents; the cue words for violence, intent, target,
negation and reported speech are predefined. Each clause containing an attack (an insult or a violent
word) is run through the grammar in `transducers`, whose path weight is the log-odds that the clause
is toxic. A text is toxic if any of its clauses is (noisy-OR).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerward.llm.tables import Materialize, scratch_tables
from ledgerward.llm.texts import (
    TextBuffer,
    sizes_to_bounds,
    iter_text_chunks,
    group_indices,
    run_starts,
)
from ledgerward.llm.transducers import FEATURES, Machine, Symbol, build_clause_grammar
from ledgerward.operators.joins import sparse_lookup_join

# Predefined cue words for each grammar symbol, in English, German, French and Spanish.
CUE_WORDS = {
    Symbol.VIOLENCE: """kill murder stab shoot strangle hurt
        töten umbringen erschießen tuer égorger matar matarte""",
    Symbol.INTENT: """will i'll we'll gonna going should
        werde werden vais allons voy vamos""",
    Symbol.TARGET: """you you're your yourself yourselves
        du dich dir euch tu toi vous tú eres usted""",
    Symbol.NEGATION: """not no never isn't aren't wasn't don't won't wouldn't
        nicht kein keine nie pas jamais nunca""",
    Symbol.REPORT: """said says wrote called calls quoted claimed
        sagte schrieb nannte dit écrit traité dijo llamó""",
}
# Prior log-odds weights: the clause intercept, the coefficient of its strongest term, and the arc features.
PRIOR_WEIGHTS = {
    "clause": -2.0,
    "strength": 0.5,
    "insult": 2.5,
    "more_insults": 1.0,
    "violence": -4.0,
    "intent": 2.5,
    "aimed_insult": 2.0,
    "aimed_threat": 6.5,
    "negated": -3.0,
    "reported": -3.0,
}

_WORD_BYTE_PATTERN = rb"[0-9A-Za-z'\x80-\xFF]"
_CLAUSE_END_PATTERN = rb"[.!?;\n]"
# Non-ASCII punctuation that would otherwise be tokenized as part of a word.
_UNICODE_PUNCTUATION = "[\u00a0¡¿«»‘“”„–—…]"
# A term is either a whole word or a prefix followed by the wildcard `*`.
_STEM_LENGTHS = range(4, 9)
_COUNT_CHUNK_BYTES = 1 << 22
_FIT_STEPS = 300
# A term with n toxic documents is significant if the probability of n random documents all being toxic is below this.
_CHANCE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Insult term strengths, grammar weights, and the base score for texts with no matching clause."""

    insults: Mapping[str, float]
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    base_rate: float = 0.01


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_documents: int = 3,
    min_precision: float = 0.7,
    sample_documents: int = 100_000,
    sample_clauses: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the `text` of `docs`, joined on `doc_id` to the `toxic` label (0 or 1) in `labels`.

    Terms are counted over all labelled documents, deduplicated by text and label. A term is a
    candidate if it occurs in at least `min_documents` toxic documents with a precision of at least
    `min_precision`; the model keeps every candidate with enough independent support. Only the ten
    grammar weights are fitted on a sample: roughly `sample_documents` labelled documents, limited to
    `sample_clauses` matched clauses.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Unless
    both classes are present, the model has no insult terms and keeps the prior weights.
    """
    valid_labels_df = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    labelled_df = sparse_lookup_join(
        docs.select("doc_id", "text"), doc_labels_df, ["doc_id"]
    )
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        deduplicated_df = labelled_df.groupBy(_valid_text(), "toxic").agg(
            F.xxhash64(F.min("doc_id")).alias("draw")
        )
        examples_df = materialize(
            deduplicated_df.withColumn("example", F.monotonically_increasing_id())
        )
        n_toxic, n_total = examples_df.agg(F.count_if("toxic"), F.count("*")).first()
        if not 0 < n_toxic < n_total:
            return ToxicityModel({})
        candidates_df = _find_candidate_terms(
            examples_df, min_documents, max(min_precision, n_toxic / n_total)
        )
        matches_df = _match_candidates(
            examples_df.filter("toxic"), candidates_df, materialize
        )
        model = _select_supported_terms(matches_df, min_documents, n_toxic, n_total)
        sample_df = examples_df.filter(
            F.pmod("draw", F.lit(n_total)) < sample_documents
        )
        return replace(model, weights=_fit_weights(sample_df, model, sample_clauses))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row, returning `doc_id`, `score` (0 to 1), `n_clauses` matched and `worst_clause`.

    The score depends only on `text`, which is never truncated. Null, empty and unmatched texts get
    the base rate and a null `worst_clause`. Rows are scored independently, so ids may be null or
    duplicated. Empty input produces empty output, and other columns are ignored.
    """
    machine = build_clause_grammar().compile()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weights = np.array([model.weights[name] for name in PRIOR_WEIGHTS])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _EncodedWords(chunk["text"])
            doc_idx, features, spans = _extract_clause_features(words, model, machine)
            log_odds = features @ weights
            log_p_clean = -np.bincount(
                doc_idx, np.logaddexp(0, log_odds), chunk.num_rows
            )
            worst_spans = {
                doc_idx[clause]: slice(*spans[clause])
                for clause in np.argsort(log_odds, kind="stable")
            }
            excerpts = [
                words.texts.raw[worst_spans[i]] if i in worst_spans else None
                for i in range(chunk.num_rows)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": 1 - (1 - model.base_rate) * np.exp(log_p_clean),
                    "n_clauses": np.bincount(doc_idx, minlength=chunk.num_rows),
                    "worst_clause": pa.array(excerpts, pa.string()),
                }
            )

    schema = f"doc_id {id_type}, score double, n_clauses bigint, worst_clause string"
    return docs.select("doc_id", _valid_text()).mapInArrow(score_batches, schema)


def _valid_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


class _EncodedWords:
    """The lowercased words of a text column, dictionary-encoded as `codes` into the `distinct` vocabulary."""

    def __init__(self, column: pa.Array):
        cleaned = pc.replace_substring_regex(
            pc.replace_substring(column, "’", "'"), _UNICODE_PUNCTUATION, " "
        )
        self.texts = TextBuffer(pc.utf8_lower(cleaned))
        self.spans = self.texts.words(_WORD_BYTE_PATTERN)
        offsets = np.append(np.column_stack(self.spans[:2]), len(self.texts.raw))
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.texts.raw)
        segments = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        encoded = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct = pc.ascii_trim(encoded.dictionary, "'").cast(pa.string())

    def terms(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield (vocabulary indices, terms), first for whole words and then for each stem length."""
        yield np.arange(len(self.distinct)), self.distinct
        word_lengths = pc.utf8_length(self.distinct).to_numpy()
        for length in _STEM_LENGTHS:
            word_idx = np.flatnonzero(word_lengths > length)
            yield word_idx, pc.utf8_replace_slice(
                self.distinct.take(word_idx), length, np.iinfo(np.int32).max, "*"
            )

    def best_terms(self, ranked_terms: pa.Array) -> np.ndarray:
        """Return the index of each word's first match in `ranked_terms`, or `len(ranked_terms)` if none."""
        ranks = np.full(len(self.distinct), len(ranked_terms))
        for word_idx, terms in self.terms():
            ranks[word_idx] = np.minimum(
                ranks[word_idx],
                pc.index_in(terms, ranked_terms).fill_null(len(ranked_terms)),
            )
        return ranks[self.codes]


def _find_candidate_terms(
    examples_df: DataFrame, min_documents: int, min_precision: float
) -> DataFrame:
    """Return candidate terms with `n_toxic` and `n_clean` document counts and `strength` (smoothed log-odds)."""
    partial_df = examples_df.mapInArrow(
        _count_terms, "term string, n_toxic bigint, n_clean bigint"
    )
    counts_df = partial_df.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    candidates_df = counts_df.filter(
        (n_toxic >= min_documents) & (n_toxic >= min_precision * (n_toxic + n_clean))
    )
    return candidates_df.withColumn("strength", F.log((n_toxic + 1) / (n_clean + 1)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        words = _EncodedWords(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        word_to_doc = group_indices(words.spans.bounds)
        for word_idx, terms in words.terms():
            encoded = terms.dictionary_encode()
            word_to_term = np.full(len(words.distinct), -1)
            word_to_term[word_idx] = encoded.indices
            pair_keys = word_to_term[words.codes] * chunk.num_rows + word_to_doc
            pair_keys = np.sort(pair_keys[pair_keys >= 0])
            term_idx, doc_idx = np.divmod(
                pair_keys[run_starts(pair_keys)], chunk.num_rows
            )
            counts = np.bincount(
                2 * term_idx + is_toxic[doc_idx], minlength=2 * len(encoded.dictionary)
            )
            n_clean, n_toxic = counts.reshape(-1, 2).T
            yield pa.record_batch(
                {"term": encoded.dictionary, "n_toxic": n_toxic, "n_clean": n_clean}
            )


def _match_candidates(
    examples_df: DataFrame, candidates_df: DataFrame, materialize: Materialize
) -> DataFrame:
    """Pair each `example` with the best `candidate` for each of its words, as a struct that sorts best first."""

    def extract_word_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
            words = _EncodedWords(chunk["text"])
            for word_idx, terms in words.terms():
                yield pa.record_batch(
                    {"word": words.distinct.take(word_idx), "term": terms}
                )

    def extract_example_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _EncodedWords(chunk["text"])
            pair_keys = np.unique(
                words.codes.astype(np.int64) * chunk.num_rows
                + group_indices(words.spans.bounds)
            )
            word_idx, doc_idx = np.divmod(pair_keys, chunk.num_rows)
            yield pa.record_batch(
                {
                    "example": chunk["example"].take(doc_idx),
                    "word": words.distinct.take(word_idx),
                }
            )

    sort_keys = (
        -F.col("strength"),
        F.col("term").endswith("*"),
        -F.length("term"),
        "term",
    )
    ranked_df = candidates_df.select(
        "term",
        F.struct(*sort_keys, "strength", "n_toxic", "n_clean").alias("candidate"),
    )
    terms_df = materialize(
        examples_df.mapInArrow(extract_word_terms, "word string, term string")
    )
    by_word = sparse_lookup_join(terms_df, ranked_df, ["term"]).groupBy("word")
    best_df = by_word.agg(F.min("candidate").alias("candidate"))
    words_df = materialize(
        examples_df.mapInArrow(extract_example_words, "example bigint, word string")
    )
    return (
        sparse_lookup_join(words_df, best_df, ["word"])
        .select("example", "candidate")
        .distinct()
    )


def _select_supported_terms(
    matches_df: DataFrame, min_support: int, n_toxic: int, n_total: int
) -> ToxicityModel:
    """Attribute each toxic document to its best candidate and keep the terms with enough independent support.

    A term's support is the number of documents attributed to it. For a significant term (see
    `_CHANCE`), it is all of its matched documents except those attributed to its top competing term.
    This drops benign words that only co-occur with an insult, e.g. across many near-duplicate texts.
    """
    attributed_df = matches_df.withColumn(
        "best", F.min("candidate").over(Window.partitionBy("example"))["term"]
    )
    by_pair = attributed_df.select("candidate.*", "best").groupBy(
        "term", "strength", "n_toxic", "n_clean", "best"
    )
    n_attributed = F.when(F.col("term") == F.col("best"), F.col("count")).otherwise(0)
    n_independent = F.sum("count") - F.max(F.col("count") - n_attributed)
    support = F.when(
        F.pow(n_toxic / n_total, "n_toxic") < _CHANCE, n_independent
    ).otherwise(F.sum(n_attributed))
    by_term = by_pair.count().groupBy("term", "strength", "n_toxic", "n_clean")
    term_stats_df = by_term.agg(
        F.sum(n_attributed).alias("n_credited"), support.alias("support")
    )
    supported_df = term_stats_df.filter(
        (F.col("support") >= min_support) & (F.col("support") > F.col("n_clean"))
    )
    terms = (
        supported_df.select("term", "strength", "n_credited")
        .toArrow()
        .sort_by("term")
        .to_pydict()
    )
    insults = dict(zip(terms["term"], terms["strength"], strict=True))
    n_explained = sum(terms["n_credited"])
    return ToxicityModel(
        insults, base_rate=(n_toxic - n_explained + 0.5) / (n_total - n_explained + 1)
    )


def _extract_clause_features(
    words: _EncodedWords, model: ToxicityModel, machine: Machine
) -> tuple[np.ndarray, ...]:
    """Return the document index, features (in `PRIOR_WEIGHTS` order) and byte span of each clause with an attack."""
    symbols = np.full(len(words.distinct), int(Symbol.WORD))
    for symbol, cues in CUE_WORDS.items():
        symbols[
            pc.is_in(words.distinct, pa.array(cues.split())).to_numpy(
                zero_copy_only=False
            )
        ] = symbol
    ranked_terms = sorted(model.insults, key=model.insults.get, reverse=True)
    ranks = words.best_terms(pa.array(ranked_terms, pa.string()))
    symbols = np.where(
        ranks < len(ranked_terms), int(Symbol.INSULT), symbols[words.codes]
    )
    strengths = np.array([*map(model.insults.get, ranked_terms), 0.0])

    clause_ends = np.searchsorted(
        words.spans.starts, np.flatnonzero(words.texts.matches(_CLAUSE_END_PATTERN))
    )
    word_to_clause = group_indices(np.append(0, clause_ends))
    has_attack = np.zeros(len(clause_ends), bool)
    has_attack[
        word_to_clause[(symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)]
    ] = True
    word_idx = np.flatnonzero(has_attack[word_to_clause])
    bounds = sizes_to_bounds(np.diff(clause_ends, prepend=0)[has_attack])
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1

    arc_features = machine.run(np.insert(symbols[word_idx], first_idx, Symbol.BREAK))
    path_features = np.add.reduceat(
        arc_features, first_idx + np.arange(len(first_idx)), dtype=np.float64
    )
    max_strength = np.maximum.reduceat(strengths[ranks[word_idx]], first_idx)
    columns = {"clause": np.ones(len(first_idx)), "strength": max_strength}
    columns.update(zip(FEATURES, path_features.T, strict=True))
    spans = np.column_stack(
        [words.spans.starts[word_idx[first_idx]], words.spans.ends[word_idx[last_idx]]]
    )
    doc_idx = np.searchsorted(words.spans.bounds, word_idx[first_idx], "right") - 1
    return doc_idx, np.column_stack([columns[name] for name in PRIOR_WEIGHTS]), spans


def _fit_weights(
    examples_df: DataFrame, model: ToxicityModel, max_clauses: int
) -> dict[str, float]:
    """Fit MAP weights under a unit-variance Gaussian prior using expectation-maximisation.

    Labels are per document, not per clause. Each iteration estimates which clauses are toxic, then
    takes a logistic regression step on those soft labels.
    """
    machine = build_clause_grammar().compile()

    def extract_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_idx, features, _ = _extract_clause_features(
                _EncodedWords(chunk["text"]), model, machine
            )
            labels = chunk.select(["draw", "toxic"]).take(doc_idx)
            yield pa.record_batch(
                [*labels.columns, *features.T], names=["draw", "toxic", *PRIOR_WEIGHTS]
            )

    schema = ", ".join(
        ["draw bigint", "toxic boolean", *(f"{name} double" for name in PRIOR_WEIGHTS)]
    )
    sample = (
        examples_df.mapInArrow(extract_clauses, schema)
        .orderBy("draw", *PRIOR_WEIGHTS)
        .limit(max_clauses)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in PRIOR_WEIGHTS])
    _, doc_idx = np.unique(sample["draw"].to_numpy(), return_inverse=True)
    is_toxic = sample["toxic"].to_numpy()
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(_FIT_STEPS):
        log_p_clean = -np.logaddexp(0, features @ weights)
        doc_scores = 1 - (1 - model.base_rate) * np.exp(
            np.bincount(doc_idx, log_p_clean)
        )
        residuals = (1 - np.exp(log_p_clean)) * (is_toxic / doc_scores[doc_idx] - 1)
        weights = weights + inv_hessian_bound @ (
            features.T @ residuals - (weights - prior)
        )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))
