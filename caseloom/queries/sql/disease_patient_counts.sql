WITH known AS (
    SELECT *, count(DISTINCT diagnosis_date) OVER (PARTITION BY patient_id, diagnosis_code) AS days
    FROM diagnoses
    WHERE patient_id IS NOT NULL
)
SELECT diagnosis_code, count(*) AS records, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (age >= 60) AS senior_patients,
       count(DISTINCT patient_id) FILTER (days >= 2) AS returning_patients,
       patients / (SELECT count(DISTINCT patient_id) FROM diagnoses) AS prevalence
FROM known
GROUP BY diagnosis_code
