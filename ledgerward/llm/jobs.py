"""Job entry points for the corpus operators.

`source` is a directory containing the Parquet tables a job needs: `documents` (doc_id, text, lang,
source), `pages` (page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id, toxic).
If an output directory is given, the job writes its full result there as Parquet.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerward.llm.decontamination import find_contamination
from ledgerward.llm.language_model import fit_suffix_tree, score_texts
from ledgerward.llm.mixing import Mixture, plan_mixture
from ledgerward.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from ledgerward.llm.quality import QualityRules, evaluate_quality
from ledgerward.llm.repeats import remove_repeats
from ledgerward.llm.sharding import shuffle_into_shards, write_shards
from ledgerward.llm.tables import read_table, utf8_bytes
from ledgerward.llm.toxicity import fit_toxicity, score_toxicity
from ledgerward.llm.urls import fit_templates, classify_urls, looks_like_junk
from ledgerward.llm.warc import read_records, write_archive
from ledgerward.sources.sinks import write_table
from ledgerward.workspace import new_scratch_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
_RECORD_OVERHEAD_BYTES = 16


def near_duplicate_classes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    shingle_words: int = 4,
) -> DataFrame:
    """Cluster documents linked by 80% shingle similarity, and flag the one to keep in each cluster."""
    clusters = near_duplicate_components(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words)
    )
    return _write_and_reload(clusters, output, "near_duplicate_classes")


def toxicity_scores(
    spark: SparkSession, source: str, output: str | None = None, *, folds: int = 5
) -> DataFrame:
    """Score every document for toxicity, holding out one fold from training."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(
        docs, read_table(spark, source, "labels").filter(~_is_holdout(folds))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model).select(
        "doc_id", _is_holdout(folds), "score", predicted, "n_clauses", "worst_clause"
    )
    return _write_and_reload(scores, output, "toxicity_scores")


def language_model_scores(
    spark: SparkSession, source: str, output: str | None = None, *, folds: int = 10
) -> DataFrame:
    """Score every document with a suffix tree fitted on the corpus, holding out one fold from training."""
    docs = read_table(spark, source, "documents")
    tree = fit_suffix_tree(docs.filter(~_is_holdout(folds)))
    train_tokens = F.lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, tree).select(
        "doc_id",
        _is_holdout(folds),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )
    return _write_and_reload(scores, output, "language_model_scores")


def repeated_passages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_length: int = 400,
) -> DataFrame:
    """Remove long duplicate substrings from all documents, and report how much was removed from each."""
    deduplicated = remove_repeats(read_table(spark, source, "documents"), min_length)
    return _write_and_reload(deduplicated, output, "repeated_passages").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tail: float = QualityRules.tail,
) -> DataFrame:
    """Compute quality metrics for every document, and reject short, repetitive and outlier documents."""
    verdicts = evaluate_quality(
        read_table(spark, source, "documents"), QualityRules(tail=tail)
    )
    return _write_and_reload(verdicts, output, "quality_verdicts")


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive in `archive`, then read the records back."""
    archive_path = f"{output}/archive" if output else new_scratch_path(spark, "archive")
    write_archive(read_table(spark, source, "pages"), archive_path)
    records = read_records(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(
    spark: SparkSession, source: str, output: str | None = None, *, window: int = 10
) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return _write_and_reload(
        find_contamination(docs, items, window), output, "benchmark_overlap"
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_entropy: float = Mixture.min_entropy,
    max_epochs: float = Mixture.max_epochs,
    budget: float = Mixture.budget,
    seed: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Plan which documents to sample, and in what order, to rebalance the source mixture."""
    mixture = Mixture(min_entropy, max_epochs, budget, seed=seed, tokenizer=tokenizer)
    return _write_and_reload(
        plan_mixture(read_table(spark, source, "documents"), mixture),
        output,
        "source_mixture",
    )


def url_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Mapping[str, str] = URL_RULES,
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to its URL template's junk rate."""
    pages = read_table(spark, source, "pages")
    tree = fit_templates(
        pages.select("url", looks_like_junk(F.col("html")).alias("is_junk"))
    )
    return _write_and_reload(classify_urls(pages, tree, rules), output, "url_verdicts")


def shard_assignment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_shards: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into `shards` with equal row counts, and return each one's shard and slot."""
    docs = read_table(spark, source, "documents")
    record_size = F.length(utf8_bytes("text")).cast("bigint") + _RECORD_OVERHEAD_BYTES
    metadata_cols = {"size": record_size, "text_crc32": F.crc32(utf8_bytes("text"))}
    sharded = shuffle_into_shards(docs, n_shards, seed=seed).withColumns(metadata_cols)
    if output:
        write_shards(sharded, f"{output}/shards")
    return sharded.select(
        "doc_id",
        *metadata_cols,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_holdout(folds: int) -> Column:
    """Flag documents in the holdout fold (fold 0). Null ids are held out, so they are never trained on."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True)
    ).alias("held_out")


def _write_and_reload(result: DataFrame, output: str | None, name: str) -> DataFrame:
    if not output:
        return result
    write_table(result, f"{output}/{name}")
    return result.sparkSession.read.parquet(f"{output}/{name}")
