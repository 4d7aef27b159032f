SELECT file_date AS batch_date, diagnosis_description AS disease, count(*) AS count
FROM diagnoses
WHERE patient_id IS NOT NULL
GROUP BY ALL
