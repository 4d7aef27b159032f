SELECT file_date AS batch_date, patient_id, age, gender, diagnosis_code, diagnosis_description,
       diagnosis_date
FROM diagnoses
