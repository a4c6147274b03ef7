SELECT column_name, category, count(*) AS n, list_contains(CASE column_name
    WHEN 'gender' THEN ['Male', 'Female']
    WHEN 'ever_married' THEN ['No', 'Yes']
    WHEN 'work_type' THEN ['Private', 'Self-employed', 'Govt_job', 'children', 'Never_worked']
    WHEN 'residence_type' THEN ['Urban', 'Rural']
    WHEN 'smoking_status' THEN ['formerly smoked', 'never smoked', 'smokes', 'Unknown']
END, category) AS has_code
FROM patients_raw UNPIVOT (
    category FOR column_name IN (gender, ever_married, work_type, residence_type, smoking_status)
)
GROUP BY column_name, category
