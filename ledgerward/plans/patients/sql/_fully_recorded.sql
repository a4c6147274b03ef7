-- Patients with every value present.
-- uses: register
FROM register
WHERE COLUMNS(*) IS NOT NULL AND isfinite(age) AND isfinite(avg_glucose_level)
