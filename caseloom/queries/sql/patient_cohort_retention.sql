WITH seen AS (
    SELECT patient_id, file_date,
           date_trunc('week', min(file_date) OVER (PARTITION BY patient_id))::DATE AS cohort_week
    FROM diagnoses
    WHERE patient_id IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT patient_id) AS cohort_size FROM seen GROUP BY ALL)
SELECT cohort_week, ((file_date - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT patient_id) AS patients, cohort_size, patients / cohort_size AS retention
FROM seen JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
