WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY cases DESC)::INTEGER AS place
    FROM (
        SELECT date_trunc('week', diagnosis_date)::DATE AS week_start,
               diagnosis_description AS disease, count(*) AS cases
        FROM diagnoses
        WHERE patient_id IS NOT NULL AND diagnosis_description IS NOT NULL
          AND diagnosis_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT now.*, coalesce(earlier.cases, 0) AS previous_cases, earlier.place AS previous_place
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.disease = now.disease AND earlier.week_start = now.week_start - 7
WHERE now.place <= 10
