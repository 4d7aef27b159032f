WITH shown AS (
    SELECT *, 'year' AS age_detail, age::VARCHAR AS shown_age FROM ($age_bands)
    UNION ALL
    SELECT *, 'group', age_group FROM ($age_bands)
),
sized AS (
    SELECT *, count(DISTINCT patient_id) OVER (
        PARTITION BY batch_date, age_detail, shown_age, gender, diagnosis_description
    ) AS alike
    FROM shown
)
SELECT batch_date, age_detail, count(*) AS records, count(*) FILTER (alike = 1) AS unique_records,
       count(*) FILTER (alike < 5) AS small_group_records, avg(1 / alike) AS mean_risk
FROM sized
GROUP BY ALL
