WITH daily AS ($_daily_cases),
tested AS (
    SELECT now.diagnosis_code, now.diagnosis_date, now.n AS cases,
           coalesce(sum(earlier.n), 0) / 4 AS baseline
    FROM daily now
    LEFT JOIN daily earlier
        ON earlier.diagnosis_code = now.diagnosis_code
       AND now.diagnosis_date - earlier.diagnosis_date IN (7, 14, 21, 28)
    WHERE now.diagnosis_date >= (SELECT min(file_date) + 28 FROM diagnoses)
      AND now.diagnosis_date <= (SELECT max(file_date) FROM diagnoses)
    GROUP BY ALL
)
SELECT *, (cases - baseline) / sqrt(baseline + 1) AS score FROM tested WHERE score > 4
