WITH patients AS (
    SELECT patient_id, count(*) AS records, count(*) FILTER (gender = 'M') AS male_rows,
           count(*) FILTER (gender = 'F') AS female_rows,
           min(year(file_date) - age) AS min_birth_year,
           max(year(file_date) - age) AS max_birth_year
    FROM diagnoses
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT *,
       CASE WHEN least(male_rows, female_rows) > 0
                THEN if(max_birth_year - min_birth_year > 1, 'both', 'gender')
            WHEN max_birth_year - min_birth_year > 1 THEN 'age' END AS conflict
FROM patients
WHERE conflict IS NOT NULL
