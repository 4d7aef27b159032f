SELECT diagnosis_code, count(*) AS records, min(age) AS min_age,
       quantile_cont(age, 0.25) AS q1_age, quantile_cont(age, 0.5) AS median_age,
       quantile_cont(age, 0.75) AS q3_age, max(age) AS max_age, avg(age) AS mean_age,
       stddev_samp(age) AS stddev_age
FROM diagnoses
WHERE patient_id IS NOT NULL AND age BETWEEN 0 AND 120
GROUP BY diagnosis_code
