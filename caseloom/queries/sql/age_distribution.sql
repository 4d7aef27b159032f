SELECT batch_date, age_group, diagnosis_description, diagnosis_code, count(*) AS count
FROM ($age_bands)
GROUP BY ALL
