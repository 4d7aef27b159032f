WITH starts AS (
    SELECT *, coalesce(diagnosis_date - lag(diagnosis_date) OVER visits > 14, true) AS is_start
    FROM ($_dated_diagnoses)
    WINDOW visits AS (PARTITION BY patient_id, diagnosis_code ORDER BY diagnosis_date)
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER visits AS episode_no
    FROM starts
    WINDOW visits AS (PARTITION BY patient_id, diagnosis_code ORDER BY diagnosis_date)
)
SELECT patient_id, diagnosis_code, episode_no::INTEGER AS episode_no,
       min(diagnosis_date) AS start_date, max(diagnosis_date) AS end_date,
       count(DISTINCT diagnosis_date) AS visit_days, count(*) AS records
FROM numbered
GROUP BY ALL
