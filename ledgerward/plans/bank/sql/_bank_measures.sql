-- One row per customer row and numeric column, with null for a value that is not finite.
SELECT row_no, column_name, CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (
        clientnum, attrition_flag, gender, education_level, marital_status, income_category,
        card_category, legacy_score_1, legacy_score_2
    ))::DOUBLE
    FROM bank_customers
) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
