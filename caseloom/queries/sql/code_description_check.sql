SELECT used.*, listed.diagnosis_description AS listed_description,
       CASE WHEN used.diagnosis_code IS NULL THEN 'no_code'
            WHEN listed.diagnosis_code IS NULL THEN 'unknown_code'
            WHEN used.diagnosis_description IS NULL THEN 'no_description'
            WHEN used.diagnosis_description = listed.diagnosis_description THEN 'match'
            WHEN used.diagnosis_description IN (SELECT diagnosis_description FROM diagnosis_codes)
                THEN 'other_disease'
            ELSE 'variant' END AS verdict
FROM (
    SELECT diagnosis_code, diagnosis_description, count(*) AS records FROM diagnoses GROUP BY ALL
) used
LEFT JOIN diagnosis_codes listed ON listed.diagnosis_code = used.diagnosis_code
