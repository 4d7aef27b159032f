SELECT strftime(diagnosis_date, '%Y%m%d') AS export_day, nullif(patient_id, '') AS patient_id, age,
       nullif(gender, '') AS gender, nullif(diagnosis_code, '') AS diagnosis_code,
       nullif(diagnosis_description, '') AS diagnosis_description, diagnosis_date
FROM diagnoses
WHERE diagnosis_date IS NOT NULL
