"""Reference SQL definitions of some corpus jobs, in the DuckDB dialect.

The queries favor clarity over speed, and the tests compare job output against them.
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(relation: str, max_n: int) -> str:
    """Build a query that explodes each row's word list `w` into `n`-grams (`phrase`) and offsets (`place`)."""
    slices = (
        f"CASE WHEN n > {i} THEN w[{i + 1}:len(w) - n + {i + 1}] END"
        for i in range(max_n)
    )
    shifted_words = ", ".join(f"unnest({slice_expr})" for slice_expr in slices)
    offsets = "unnest(range(len(w) - n + 1)) AS place"
    return f"SELECT * EXCLUDE w, {offsets}, concat_ws(' ', {shifted_words}) AS phrase FROM {relation} WHERE n > 0"


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_SPACED_WORDS} AS w, least(len(w), 4) AS n FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase AS shingle FROM ({_ngrams_sql("words", 4)})),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst FROM overlap JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
windows AS ({_ngrams_sql("items", 10)}),
phrases AS ({_ngrams_sql("docs JOIN (SELECT DISTINCT n FROM items) ON n <= len(w)", 10)}),
hit_words AS (
    SELECT doc_id, item_id, phrases.place + unnest(range(n)) AS word
    FROM phrases JOIN windows USING (n, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
