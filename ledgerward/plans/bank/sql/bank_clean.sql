-- uses: known_customers
SELECT
    row_number() OVER (ORDER BY clientnum) - 1 AS row_index,
    * EXCLUDE (clientnum, legacy_score_1, legacy_score_2)
FROM known_customers
