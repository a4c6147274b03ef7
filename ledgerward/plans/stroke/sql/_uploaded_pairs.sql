-- Every demographic record of the uploads with every health record of the same patient.
-- uses: uploaded_records
SELECT
    person.age, person.work_type, person.residence_type,
    health.hypertension, health.heart_disease, health.avg_glucose_level, health.smoking_status,
    health.stroke
FROM uploaded_records AS person JOIN uploaded_records AS health USING (id)
WHERE person.half = 'demographic' AND health.half = 'health'
