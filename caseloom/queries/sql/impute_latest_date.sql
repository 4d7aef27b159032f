SELECT * REPLACE (
    coalesce(diagnosis_date, max(diagnosis_date) OVER (PARTITION BY batch_date)) AS diagnosis_date
)
FROM ($drop_null_key)
