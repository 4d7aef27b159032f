SELECT * FROM diagnoses
WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL AND diagnosis_date IS NOT NULL
