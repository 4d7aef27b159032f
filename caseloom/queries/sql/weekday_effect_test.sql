WITH used AS (
    SELECT diagnosis_code, dayofweek(diagnosis_date) + 1 AS weekday
    FROM diagnoses
    WHERE diagnosis_code IS NOT NULL AND diagnosis_date IS NOT NULL
),
cells AS (
    SELECT diagnosis_code, weekday, cases, total, coalesce(seen, 0) AS observed,
           cases * total / (SELECT count(*) FROM used) AS expected
    FROM (
        SELECT diagnosis_code, count(*) AS cases, unnest(range(1, 8)) AS weekday
        FROM used
        GROUP BY diagnosis_code
    )
    JOIN (SELECT weekday, count(*) AS total FROM used GROUP BY ALL) USING (weekday)
    LEFT JOIN (SELECT *, count(*) AS seen FROM used GROUP BY ALL) USING (diagnosis_code, weekday)
)
SELECT diagnosis_code, cases, sum(pow(observed - expected, 2) / expected) AS chi_square,
       first(weekday ORDER BY observed / total DESC, weekday)::INTEGER AS peak_dayofweek,
       max(observed / expected) AS peak_ratio, chi_square > 12.592 AS differs
FROM cells
GROUP BY diagnosis_code, cases
