-- The register with BMI as a number, or null where its text is none.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(bmi, ' *\d+(\.\d+)? *') THEN trim(bmi)::DOUBLE END AS bmi
)
FROM patients_raw
