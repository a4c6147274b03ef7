WITH split AS (
    SELECT line_id, [
        nullif(trim(CASE
            WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE field
        END, ' '), '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS f
    FROM card_sales_csv
    WHERE trim(line, ' ') <> ''
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime(regexp_replace(field, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        END
        FOR field IN [f[1], f[9], f[10]]
    ] AS times
    FROM split
    WHERE f[3] IS DISTINCT FROM 'Price'
), checked AS (
    SELECT *, CASE
        WHEN len(f) <> 12 THEN 'fields'
        WHEN NOT regexp_full_match(f[3], '-?\d{1,18}') THEN 'price'
        WHEN list_count(times) < list_count([f[1], f[9], f[10]]) THEN 'time'
        WHEN NOT regexp_full_match(f[11], '-?\d+(\.\d+)?') THEN 'coordinate'
        WHEN NOT regexp_full_match(f[12], '-?\d+(\.\d+)?') THEN 'coordinate'
    END AS problem
    FROM timed
)
SELECT
    line_id, problem, times[1] AS transaction_date, f[2] AS product, f[3]::BIGINT AS price,
    f[4] AS payment_type, f[5] AS name, f[6] AS city, f[7] AS state, f[8] AS country,
    times[2] AS account_created, times[3] AS last_login,
    f[11]::DOUBLE AS latitude, f[12]::DOUBLE AS longitude
FROM checked
WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_id, problem FROM checked WHERE problem IS NOT NULL
