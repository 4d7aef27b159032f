WITH has AS (SELECT *, count(*) OVER (PARTITION BY code) AS patients FROM ($_patient_diseases))
SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared_patients, a.patients AS patients_a,
       b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM has) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients
HAVING count(*) >= 5
