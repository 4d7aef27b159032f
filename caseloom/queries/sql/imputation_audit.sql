WITH totals AS (
    SELECT batch_date, count(*) AS records, count(*) - count(patient_id) AS dropped,
           median(age) FILTER (patient_id IS NOT NULL) AS median_age,
           max(diagnosis_date) FILTER (patient_id IS NOT NULL) AS latest_date,
           count(patient_id) FILTER (age IS NULL) AS ageless,
           count(patient_id) FILTER (diagnosis_date IS NULL) AS undated
    FROM ($_typed_intake)
    GROUP BY batch_date
)
SELECT * EXCLUDE (ageless, undated),
       if(median_age IS NULL, 0, ageless) AS ages_filled,
       if(latest_date IS NULL, 0, undated) AS dates_filled,
       if(median_age >= 60, ageless, 0) AS seniors_by_fill
FROM totals
