-- Complete patients with the exploration's codes.
-- uses: complete
SELECT * REPLACE (
    list_position(['Male', 'Female'], gender) - 1 AS gender,
    list_position(['No', 'Yes'], ever_married) - 1 AS ever_married,
    list_position(['Private', 'Self-employed', 'Govt_job', 'children', 'Never_worked'], work_type)
        AS work_type,
    list_position(['Urban', 'Rural'], residence_type) - 1 AS residence_type,
    list_position(['formerly smoked', 'never smoked', 'smokes', 'Unknown'], smoking_status)
        AS smoking_status
)
FROM complete
