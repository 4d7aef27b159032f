SELECT diagnosis_date AS batch_date, count(*) AS records
FROM ($clean_records)
WHERE diagnosis_date IS NOT NULL
GROUP BY diagnosis_date
