SELECT diagnosis_code, day AS case_date,
       coalesce(sum(n) FILTER (diagnosis_date = day), 0)::BIGINT AS cases,
       coalesce(sum(n) FILTER (day - diagnosis_date BETWEEN 0 AND 6), 0) / 7 AS average_7d,
       coalesce(sum(n) FILTER (day - diagnosis_date BETWEEN 0 AND 6), 0)
           / sum(n) FILTER (day - diagnosis_date BETWEEN 7 AND 13) AS growth,
       coalesce(sum(n) FILTER (diagnosis_date BETWEEN first_day AND day), 0)::BIGINT
           AS running_cases
FROM (
    SELECT diagnosis_code, unnest((SELECT list(day) FROM ($_calendar))) AS day,
           (SELECT min(file_date) FROM diagnoses) AS first_day
    FROM diagnosis_codes
)
LEFT JOIN ($_daily_cases) USING (diagnosis_code)
GROUP BY diagnosis_code, day
