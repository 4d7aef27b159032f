WITH tidied AS (
    SELECT nullif(translate(trim(patient_id, ' '), $_capitals), '') AS id,
           translate(trim(gender, ' '), $_capitals) AS sex,
           nullif(translate(trim(diagnosis_code, ' '), $_capitals), '') AS code,
           nullif(translate(trim(diagnosis_description, ' '), $_capitals), '') AS name, *
    FROM diagnoses
),
unambiguous AS (
    SELECT translate(trim(diagnosis_description, ' '), $_capitals) AS name,
           any_value(diagnosis_code) AS named_code
    FROM diagnosis_codes
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT id AS patient_id, age,
       CASE WHEN sex IN ('M', 'MALE') THEN 'M' WHEN sex IN ('F', 'FEMALE') THEN 'F' END AS gender,
       coalesce(code, named_code) AS diagnosis_code,
       coalesce(listed.diagnosis_description, tidied.diagnosis_description)
           AS diagnosis_description,
       diagnosis_date, file_date
FROM tidied
LEFT JOIN unambiguous USING (name)
LEFT JOIN diagnosis_codes listed ON listed.diagnosis_code = coalesce(code, named_code)
