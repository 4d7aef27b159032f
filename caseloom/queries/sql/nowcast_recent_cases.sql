WITH files AS (
    SELECT max(file_date) AS today, max(file_date) - min(file_date) AS oldest FROM diagnoses
),
calendar AS (SELECT today, unnest(range(oldest + 1)) AS days_old FROM files),
cases AS (
    SELECT diagnosis_code, greatest(file_date - diagnosis_date, 0) AS delay,
           today - diagnosis_date AS days_old, 0.5::DOUBLE ** (days_old / 14) AS recency
    FROM ($_dated_diagnoses), files
    WHERE diagnosis_code IN (SELECT diagnosis_code FROM diagnosis_codes)
      AND days_old BETWEEN 0 AND oldest
),
growth AS (
    SELECT wait,
           count(*) FILTER (delay <= wait) / nullif(count(*) FILTER (delay < wait), 0) AS factor
    FROM (SELECT days_old AS wait FROM calendar) JOIN cases ON days_old >= wait
    GROUP BY wait
),
days AS (
    SELECT today, days_old, 1 / coalesce(product(factor), 1) AS completeness
    FROM calendar LEFT JOIN growth ON wait > days_old
    GROUP BY today, days_old
),
weekdays AS (
    SELECT weekday, coalesce(reports, 0) / exposure AS usual
    FROM (
        SELECT days_old % 7 AS weekday, sum(0.5::DOUBLE ** (days_old / 14) * completeness) AS exposure
        FROM days GROUP BY weekday
    )
    LEFT JOIN (SELECT days_old % 7 AS weekday, sum(recency) AS reports FROM cases GROUP BY weekday)
    USING (weekday)
),
shares AS (
    SELECT diagnosis_code, coalesce(sum(recency) / (SELECT sum(recency) FROM cases), 0) AS share
    FROM diagnosis_codes LEFT JOIN cases USING (diagnosis_code)
    GROUP BY diagnosis_code
)
SELECT diagnosis_code, today - days_old::INTEGER AS case_date, count(delay) AS reported, completeness,
       reported + share * usual * (1 - completeness) AS expected
FROM shares CROSS JOIN days JOIN weekdays ON weekday = days_old % 7
LEFT JOIN cases USING (diagnosis_code, days_old)
WHERE days_old < 14
GROUP BY diagnosis_code, case_date, completeness, share, usual
