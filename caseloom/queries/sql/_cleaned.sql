-- The records of a relation named typed that have a patient, with ages and dates filled.
SELECT * REPLACE (
    coalesce(age, trunc(median(age) OVER (PARTITION BY batch_date))::INTEGER) AS age,
    coalesce(diagnosis_date, max(diagnosis_date) OVER (PARTITION BY batch_date)) AS diagnosis_date
)
FROM typed
WHERE patient_id IS NOT NULL
