-- uses: feed_records
SELECT * EXCLUDE (line_id, sent_at), line_id, sent_at, count(*) OVER (PARTITION BY id) AS n_lines
FROM feed_records
WHERE COLUMNS(* EXCLUDE sent_at) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1
