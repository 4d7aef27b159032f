WITH known AS (SELECT * FROM diagnoses WHERE patient_id IS NOT NULL),
own AS (
    SELECT patient_id, file_date, max(age) AS own_age FROM known WHERE age IS NOT NULL GROUP BY ALL
),
medians AS (SELECT file_date, trunc(median(age))::INTEGER AS median_age FROM known GROUP BY ALL)
SELECT ageless.patient_id, diagnosis_code, ageless.file_date,
       coalesce(own_age, median_age) AS filled_age,
       CASE WHEN own_age IS NOT NULL THEN 'patient' WHEN median_age IS NOT NULL THEN 'median'
            ELSE 'none' END AS fill_source
FROM (SELECT * FROM known WHERE age IS NULL) ageless
ASOF LEFT JOIN own ON own.patient_id = ageless.patient_id AND own.file_date <= ageless.file_date
JOIN medians ON medians.file_date = ageless.file_date
