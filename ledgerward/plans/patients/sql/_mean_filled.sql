-- Patients with whole ages and the mean for a missing BMI, rounded in decimal arithmetic.
SELECT * REPLACE (
    TRY_CAST(trunc(age) AS INT) AS age,
    round(coalesce(bmi, (avg(bmi) OVER ())::DECIMAL(18, 10)), 1)::DOUBLE AS bmi
)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(bmi, ' *\d+(\.\d+)? *') THEN trim(bmi)::DECIMAL(38, 24) END
            AS bmi
    )
    FROM patients_raw
    WHERE gender <> 'Other'
)
