-- The exact figures that approx_rolling_patients estimates.
SELECT window_days, day AS window_end, count(patient_id) AS records,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (age >= 60) AS seniors
FROM (SELECT day, unnest([7, 28]) AS window_days FROM ($_calendar))
LEFT JOIN diagnoses ON file_date > day - window_days AND file_date <= day
GROUP BY ALL
