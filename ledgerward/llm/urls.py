"""URL filtering with explicit rules, falling back to a tree of path templates learned per host.

The tree is built top-down, one path segment at a time. A branch stays literal only if it has enough
labelled URLs and its junk rate differs significantly from that of its siblings. All other branches,
including one-off segments, are merged into the wildcard `*`. Literal branches with similar junk
rates are also merged, as in `{help,...}`. Merged branches share a subtree. All logic is implemented
as native DataFrame expressions.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.tables import join_totals, scratch_tables
from ledgerward.workspace import truncate_lineage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Path components that are always treated as variables, replaced in order: long hex ids, then numbers.
_PLACEHOLDER_PATTERNS = {
    r"\b(?=[a-fA-F-]{0,15}[0-9])[0-9a-fA-F-]{16,}+": "{id}",
    r"[0-9]+": "{n}",
}
# Number of equal-width junk rate buckets. Rates in the same bucket are considered similar.
_BANDS = 10
_COUNT_COLUMNS = ("n_labelled", "n_junk")


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: the literal branches at each depth, and the junk rates per template and per host."""

    branches: Sequence[DataFrame]
    templates: DataFrame
    hosts: DataFrame


def fit_templates(
    labelled_df: DataFrame,
    min_support: int = 10,
    min_z: float = 3.0,
    smoothing: float = 10.0,
    max_depth: int = 8,
) -> TemplateTree:
    """Fit a template tree on `url` and the boolean label `is_junk`, ignoring rows with a null label.

    A literal branch needs at least `min_support` labels and a two-proportion z-score of at least
    `min_z`. Each template's junk rate is smoothed towards its host's rate with `smoothing`
    pseudo-counts, and each host's rate likewise towards the global rate. Segments from `max_depth`
    onwards are treated as a single segment. Rows are not deduplicated, and a tree fitted on empty
    input blocks nothing.
    """
    parsed_df = labelled_df.filter(F.isnotnull("is_junk")).select(
        *_parse_host_and_path(), "is_junk"
    )
    counts_df = parsed_df.groupBy("host", _normalize_path().alias("shape")).agg(
        F.count("*").alias("n_labelled"), F.count_if("is_junk").alias("n_junk")
    )
    with scratch_tables(labelled_df.sparkSession, "url-templates") as materialize:
        paths_df = materialize(counts_df.withColumn("template", F.col("host")))
        n_levels, n_labelled, n_junk = paths_df.agg(
            F.max(F.regexp_count("shape", F.lit("/"))), *_sum_counts()
        ).first()
        depth = min(n_levels or 1, max_depth)
        branches = []
        for level in range(depth):
            segments_df = paths_df.withColumn("segment", _path_segment(level, depth))
            branches.append(
                truncate_lineage(
                    _find_significant_branches(segments_df, min_support, min_z)
                )
            )
            paths_df = materialize(_extend_templates(segments_df, branches[-1]))

        def smooth_rate(prior: Column) -> Column:
            return (F.col("n_junk") + smoothing * prior) / (
                F.col("n_labelled") + smoothing
            )

        global_rate = F.lit(n_junk / n_labelled if n_labelled else 0.0)
        host_counts_df = paths_df.groupBy("host").agg(*_sum_counts())
        hosts_df = truncate_lineage(
            host_counts_df.select("host", smooth_rate(global_rate).alias("host_share"))
        )
        leaves_df = (
            paths_df.groupBy("host", "template")
            .agg(*_sum_counts())
            .join(hosts_df, "host")
        )
        rates_df = leaves_df.select(
            "template",
            *_COUNT_COLUMNS,
            smooth_rate(F.col("host_share")).alias("junk_share"),
        )
        return TemplateTree(branches, truncate_lineage(rates_df), hosts_df)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Mapping[str, str],
    max_junk_share: float = 0.6,
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `junk_share`.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. Rules also
    match subdomains. The longest matching rule wins, with ties going to the first one listed. If no
    rule matches, a URL is blocked when its template's junk rate exceeds `max_junk_share`. Unseen
    templates fall back to the host's rate, and unseen hosts are allowed.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased; the
    path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`. URLs may be of
    any length, and ids may be null or duplicated. Empty input produces empty output, and other
    columns are ignored.
    """
    matched_rule = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=len, reverse=True)):
        host, slash, path = rule.partition("/")
        matches_host = F.concat(F.lit("."), "host").endswith(f".{host}")
        matched_rule = F.when(
            matches_host & F.col("path").startswith(slash + path), rule
        ).otherwise(matched_rule)

    parsed_df = pages.select("page_id", *_parse_host_and_path()).withColumn(
        "shape", _normalize_path()
    )
    paths_df = (
        parsed_df.select("host", "shape")
        .distinct()
        .withColumn("template", F.col("host"))
    )
    for level, branches in enumerate(tree.branches):
        paths_df = _extend_templates(
            paths_df.withColumn("segment", _path_segment(level, len(tree.branches))),
            branches,
        )
    rates_df = paths_df.join(tree.templates, "template", "left").join(
        tree.hosts, "host", "left"
    )
    junk_share = F.coalesce("junk_share", "host_share").alias("junk_share")
    rates_df = rates_df.select("host", "shape", "template", junk_share)

    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    exceeds_threshold = F.col("junk_share") > max_junk_share
    is_blocked = F.when(F.isnull("rule"), exceeds_threshold).otherwise(
        F.col("rule").isin(block_rules)
    )
    scored_df = join_totals(parsed_df, rates_df, ["host", "shape"]).withColumn(
        "rule", matched_rule
    )
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "template", "junk_share"
    )


def looks_like_junk(
    html: Column, min_characters: int = 300, max_noise_share: float = 0.1
) -> Column:
    """Flag pages with too little visible text or too many uppercase letters and symbols. Nulls propagate."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    visible_text = F.regexp_replace(html, markup_pattern, "")
    n_noise = F.length(F.regexp_replace(visible_text, r"[^A-Z#*$%&|!]+", ""))
    return (F.length(visible_text) < min_characters) | (
        n_noise > max_noise_share * F.length(visible_text)
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _normalize_path() -> Column:
    normalized = F.col("path")
    for pattern, placeholder in _PLACEHOLDER_PATTERNS.items():
        normalized = F.regexp_replace(normalized, pattern, placeholder)
    return normalized


def _path_segment(level: int, depth: int) -> Column:
    """Return the normalized path's segment at `level`, or null past its end. The last level holds the remainder."""
    return F.get(F.split("shape", "/", depth + 1), level + 1)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _find_significant_branches(
    segments_df: DataFrame, min_support: int, min_z: float
) -> DataFrame:
    """Return the (`template`, `segment`) pairs whose junk rate differs from their siblings', with their `literal`."""
    children_df = (
        segments_df.filter(F.isnotnull("segment"))
        .groupBy("template", "segment")
        .agg(*_sum_counts())
    )
    parents_df = (
        children_df.groupBy("template")
        .agg(*_sum_counts())
        .toDF("template", "n_all", "n_all_junk")
    )
    n_labelled = F.col("n_labelled")
    pooled_rate = F.col("n_all_junk") / F.col("n_all")
    variance = (
        n_labelled * pooled_rate * (1 - pooled_rate) * (1 - n_labelled / F.col("n_all"))
    )
    z_score = F.try_divide(
        F.abs(F.col("n_junk") - n_labelled * pooled_rate), F.sqrt(variance)
    )
    supported_df = join_totals(
        children_df.filter(n_labelled >= min_support), parents_df, "template"
    )
    bucket = F.least(
        F.floor(_BANDS * F.col("n_junk") / n_labelled), F.lit(_BANDS - 1)
    ).alias("band")
    significant_df = truncate_lineage(
        supported_df.filter(z_score >= min_z).select("template", "segment", bucket)
    )
    min_segment = F.min("segment")
    literal = (
        F.when(F.count("*") == 1, min_segment)
        .otherwise(F.format_string("{%s,...}", min_segment))
        .alias("literal")
    )
    group_keys = ["template", "band"]
    return join_totals(
        significant_df, significant_df.groupBy(group_keys).agg(literal), group_keys
    ).drop("band")


def _extend_templates(segments_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Append the next segment's branch literal to each template, or the wildcard if no branch matches."""
    suffix = F.when(F.isnotnull("segment"), F.coalesce("literal", F.lit("*")))
    joined_df = segments_df.join(branches_df, ["template", "segment"], "left")
    return joined_df.withColumn("template", F.concat_ws("/", "template", suffix)).drop(
        "segment", "literal"
    )
