SELECT * EXCLUDE (file_date), min(file_date) AS first_file_date, count(*) AS copies,
       count(DISTINCT file_date) AS files
FROM diagnoses
WHERE patient_id IS NOT NULL
GROUP BY ALL
