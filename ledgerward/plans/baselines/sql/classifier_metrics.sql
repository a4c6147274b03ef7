-- uses: age_rule
SELECT
    label,
    count(*) FILTER (stroke = label AND prediction = label) AS tp,
    count(*) FILTER (stroke <> label AND prediction = label) AS fp,
    count(*) FILTER (stroke = label AND prediction <> label) AS fn,
    count(*) FILTER (stroke <> label AND prediction <> label) AS tn,
    tp / nullif(tp + fp, 0) AS class_precision,
    tp / nullif(tp + fn, 0) AS class_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    fp / nullif(fp + tn, 0) AS false_positive_rate,
    (tp + tn) / nullif(count(stroke), 0) AS accuracy
FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN age_rule ON true
GROUP BY label
