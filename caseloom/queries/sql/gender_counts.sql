SELECT file_date AS batch_date, diagnosis_code,
       nullif(count(*) FILTER (gender = 'M'), 0) AS male_rows,
       nullif(count(*) FILTER (gender = 'F'), 0) AS female_rows,
       nullif(count(*) FILTER (gender IS NULL OR gender NOT IN ('M', 'F')), 0) AS other_rows
FROM diagnoses
WHERE patient_id IS NOT NULL
GROUP BY ALL
