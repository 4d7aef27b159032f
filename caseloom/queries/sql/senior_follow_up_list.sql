WITH visits AS (
    SELECT *, max(diagnosis_date) OVER (PARTITION BY patient_id) AS last_visit
    FROM diagnoses
    WHERE patient_id IS NOT NULL AND diagnosis_date <= file_date
)
SELECT patient_id, max(age) AS age, last_visit,
       ((SELECT max(file_date) FROM diagnoses) - last_visit)::INTEGER AS days_since,
       count(DISTINCT diagnosis_date) AS visit_days,
       coalesce(
           string_agg(DISTINCT diagnosis_code, ',' ORDER BY diagnosis_code)
               FILTER (diagnosis_date = last_visit),
           ''
       ) AS last_codes
FROM visits
GROUP BY patient_id, last_visit
HAVING max(age) >= 60 AND (SELECT max(file_date) FROM diagnoses) - last_visit > 30
