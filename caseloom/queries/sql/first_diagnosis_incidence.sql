WITH seen AS (
    SELECT patient_id, diagnosis_code, date_trunc('week', diagnosis_date)::DATE AS week_start,
           min(diagnosis_date) OVER (PARTITION BY patient_id, diagnosis_code) AS onset,
           min(diagnosis_date) OVER (PARTITION BY patient_id) AS first_visit
    FROM ($_dated_diagnoses)
)
SELECT week_start, diagnosis_code, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (onset >= week_start) AS new_cases,
       count(DISTINCT patient_id) FILTER (first_visit >= week_start) AS new_patients
FROM seen
GROUP BY ALL
