WITH cells AS (SELECT *, age AS age_text, diagnosis_date AS date_text FROM intake_rows)
SELECT patient_id, age_text AS age, gender, diagnosis_code, diagnosis_description,
       date_text AS diagnosis_date, note, file_date,
       concat_ws(',',
           CASE WHEN patient_id IS NULL OR regexp_full_match(patient_id, ' *') THEN 'patient' END,
           CASE WHEN age_text IS NOT NULL AND (typed.age IS NULL OR typed.age NOT BETWEEN 0 AND 120)
                THEN 'age' END,
           CASE WHEN gender NOT IN ('M', 'F') THEN 'gender' END,
           CASE WHEN diagnosis_code IS NOT NULL
                 AND diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes)
                THEN 'code' END,
           CASE WHEN date_text IS NOT NULL
                 AND (typed.diagnosis_date IS NULL OR typed.diagnosis_date > file_date)
                THEN 'date' END
       ) AS reasons
FROM ($_typed_cells) typed
WHERE reasons <> ''
