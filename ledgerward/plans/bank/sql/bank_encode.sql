-- uses: known_customers
SELECT
    row_number() OVER (ORDER BY clientnum) - 1 AS row_index,
    * EXCLUDE (clientnum, legacy_score_1, legacy_score_2) REPLACE (
        list_position(['Attrited Customer', 'Existing Customer'], attrition_flag) - 1
            AS attrition_flag,
        list_position(['F', 'M'], gender) - 1 AS gender,
        list_position(
            ['Uneducated', 'High School', 'Graduate', 'College', 'Post-Graduate', 'Doctorate'],
            education_level) - 1 AS education_level,
        CASE marital_status WHEN 'Single' THEN 0 WHEN 'Married' THEN 1 WHEN 'Divorced' THEN 3 END
            AS marital_status,
        list_position(
            ['Less than $40K', '$40K - $60K', '$60K - $80K', '$80K - $120K', '$120K +'],
            income_category) - 1 AS income_category,
        list_position(['Blue', 'Silver', 'Gold', 'Platinum'], card_category) - 1 AS card_category
    )
FROM known_customers
