SELECT batch_date,
       count(*) - count(patient_id) AS patient_id,
       count(*) - count(age) AS age,
       count(*) - count(gender) AS gender,
       count(*) - count(diagnosis_code) AS diagnosis_code,
       count(*) - count(diagnosis_description) AS diagnosis_description,
       count(*) - count(diagnosis_date) AS diagnosis_date
FROM ($_typed_intake)
GROUP BY batch_date
