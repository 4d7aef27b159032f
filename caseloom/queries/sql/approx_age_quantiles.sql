WITH ages AS (
    SELECT diagnosis_code, week_start, count(*) AS records, list_sort(list(age)) AS sorted
    FROM (
        SELECT diagnosis_code, date_trunc('week', file_date)::DATE AS week_start, age
        FROM diagnoses
        WHERE patient_id IS NOT NULL AND age IS NOT NULL
    )
    GROUP BY GROUPING SETS ((diagnosis_code, week_start), (diagnosis_code))
)
SELECT diagnosis_code, week_start, records,
       sorted[(25 * records + 99) // 100] AS p25_age, sorted[(50 * records + 99) // 100] AS p50_age,
       sorted[(75 * records + 99) // 100] AS p75_age, sorted[(95 * records + 99) // 100] AS p95_age
FROM ages
