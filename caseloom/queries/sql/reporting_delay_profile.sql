WITH delays AS (
    SELECT diagnosis_date, file_date - diagnosis_date AS delay
    FROM diagnoses
    WHERE diagnosis_date IS NOT NULL
)
SELECT diagnosis_date, count(*) AS records, count(*) FILTER (delay < 0) AS premature,
       count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay BETWEEN 0 AND 3) AS within_3_days,
       count(*) FILTER (delay BETWEEN 0 AND 7) AS within_7_days,
       avg(delay) FILTER (delay >= 0) AS mean_delay,
       list_sort(list(delay) FILTER (delay >= 0))[
           (95 * count(*) FILTER (delay >= 0) + 99) // 100
       ]::INTEGER AS p95_delay
FROM delays
GROUP BY diagnosis_date
