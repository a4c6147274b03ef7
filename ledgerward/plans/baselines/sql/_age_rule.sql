-- The outcome, and a stroke predicted for everyone from 60.
SELECT stroke, (age >= 60)::INT AS prediction
FROM patients_numeric
WHERE stroke IN (0, 1) AND age IS NOT NULL
