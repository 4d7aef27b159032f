-- The exact figures that approx_patients_per_disease estimates.
SELECT diagnosis_code, month_start, count(*) AS records, count(DISTINCT patient_id) AS patients
FROM (SELECT *, date_trunc('month', file_date)::DATE AS month_start FROM diagnoses)
WHERE patient_id IS NOT NULL
GROUP BY GROUPING SETS ((diagnosis_code, month_start), (diagnosis_code))
