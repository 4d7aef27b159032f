WITH onsets AS (
    SELECT patient_id, diagnosis_code AS code, min(diagnosis_date) AS onset,
           count(*) OVER (PARTITION BY diagnosis_code) AS at_risk
    FROM ($_dated_diagnoses)
    GROUP BY patient_id, diagnosis_code
)
SELECT a.code AS from_code, b.code AS to_code, count(*) AS patients,
       avg(b.onset - a.onset) AS mean_days, count(*) / a.at_risk AS share
FROM onsets a JOIN onsets b ON a.patient_id = b.patient_id AND b.onset - a.onset BETWEEN 1 AND 30
GROUP BY a.code, b.code, a.at_risk
HAVING count(*) >= 5
