-- uses: curves
SELECT
    score_column, max(tp) AS n_positive, max(fp) AS n_negative,
    sum(roc_strip) AS roc_area, CASE WHEN n_negative > 0 THEN sum(pr_strip) END AS pr_area
FROM (
    SELECT
        *,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER curve)
            * (true_positive_rate + lag(true_positive_rate, 1, 0) OVER curve) / 2 AS roc_strip,
        (true_positive_rate - lag(true_positive_rate, 1, 0) OVER curve)
            * (class_precision + lag(class_precision, 1, class_precision) OVER curve) / 2 AS pr_strip
    FROM curves
    WINDOW curve AS (PARTITION BY score_column ORDER BY threshold DESC)
)
GROUP BY score_column
