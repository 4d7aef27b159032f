WITH visits AS (
    SELECT diagnosis_code, list_sort(list(DISTINCT diagnosis_date)) AS dates
    FROM ($_dated_diagnoses)
    WHERE diagnosis_date BETWEEN (SELECT min(file_date) FROM diagnoses) AND file_date
    GROUP BY patient_id, diagnosis_code
),
waits AS (
    SELECT diagnosis_code, dates[2] IS NOT NULL AS came_back,
           coalesce(dates[2], (SELECT max(file_date) FROM diagnoses)) - dates[1] AS wait
    FROM visits
),
steps AS (
    SELECT diagnosis_code, days::INTEGER AS days, count(*) FILTER (wait >= days) AS at_risk,
           count(*) FILTER (came_back AND wait = days) AS returned
    FROM (SELECT DISTINCT diagnosis_code, wait AS days FROM waits WHERE came_back)
    JOIN waits USING (diagnosis_code)
    GROUP BY ALL
)
SELECT *,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY diagnosis_code ORDER BY days)
           AS share_returned
FROM steps
