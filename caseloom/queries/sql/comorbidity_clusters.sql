WITH RECURSIVE linked AS (
    SELECT code_a, code_b FROM ($comorbidity_pairs)
    WHERE 10 * shared_patients >= patients_a + patients_b - shared_patients
),
links AS (SELECT code_a, code_b FROM linked UNION ALL SELECT code_b, code_a FROM linked),
reaches(code, other) AS (
    SELECT DISTINCT code, code FROM ($_patient_diseases)
    UNION
    SELECT code, code_b FROM reaches JOIN links ON code_a = other
)
SELECT code AS diagnosis_code, min(other) AS cluster_code, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE code_a = code) AS links
FROM reaches
GROUP BY code
