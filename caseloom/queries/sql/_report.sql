-- The flattened quality report of a relation named typed.
SELECT batch_date, '' AS missing_columns,
       (SELECT count(*)
        FROM (SELECT *, count(*) AS copies FROM typed GROUP BY ALL) groups
        WHERE groups.batch_date = typed.batch_date AND copies >= 3) AS duplicate_records,
       count(*) - count(patient_id) AS null_patient_id,
       count(*) - count(age) AS null_age,
       count(*) - count(gender) AS null_gender,
       count(*) - count(diagnosis_code) AS null_diagnosis_code,
       count(*) - count(diagnosis_description) AS null_diagnosis_description,
       count(*) - count(diagnosis_date) AS null_diagnosis_date
FROM typed
GROUP BY batch_date
