-- uses: exploration_coded
WITH ranks AS (
    SELECT id, column_name, dense_rank() OVER (PARTITION BY column_name ORDER BY value) AS place
    FROM (FROM exploration_coded WHERE COLUMNS(*) IS NOT NULL)
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    nullif(corr(a.place, b.place), 'NaN'::DOUBLE) AS correlation
FROM ranks AS a JOIN ranks AS b USING (id)
GROUP BY ALL
