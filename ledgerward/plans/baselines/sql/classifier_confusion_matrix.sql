-- uses: age_rule
SELECT stroke AS label, prediction, count(*) AS n FROM age_rule GROUP BY ALL
