-- Each distinct value of three measures as the threshold from which a stroke is predicted.
SELECT
    *,
    tp / nullif(max(tp) OVER (PARTITION BY score_column), 0) AS true_positive_rate,
    fp / nullif(max(fp) OVER (PARTITION BY score_column), 0) AS false_positive_rate,
    tp / (tp + fp) AS class_precision
FROM (
    SELECT DISTINCT
        score_column, threshold,
        (sum(stroke) OVER at_or_above)::BIGINT AS tp,
        (sum(1 - stroke) OVER at_or_above)::BIGINT AS fp
    FROM patients_numeric UNPIVOT (threshold FOR score_column IN (age, avg_glucose_level, bmi))
    WHERE stroke IN (0, 1) AND isfinite(threshold)
    WINDOW at_or_above AS (PARTITION BY score_column ORDER BY threshold DESC)
)
