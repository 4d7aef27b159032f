SELECT DISTINCT patient_id, diagnosis_code AS code FROM diagnoses
WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
