WITH unlisted AS (
    SELECT *, count(diagnosis_description) OVER (
        PARTITION BY diagnosis_code, diagnosis_description
    ) AS votes
    FROM diagnoses
    WHERE diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes)
      AND diagnosis_code IS NOT NULL
),
uses AS (
    SELECT diagnosis_code, count(*) AS records, min(file_date) AS first_file_date,
           max(file_date) AS last_file_date,
           first(diagnosis_description ORDER BY votes DESC, diagnosis_description)
               AS usual_description
    FROM unlisted
    GROUP BY diagnosis_code
)
SELECT *,
       coalesce(
           (SELECT listed.diagnosis_code FROM diagnosis_codes listed
            WHERE listed.diagnosis_code
                = nullif(translate(trim(uses.diagnosis_code, ' '), $_capitals), '')),
           (SELECT if(count(*) = 1, min(listed.diagnosis_code), NULL) FROM diagnosis_codes listed
            WHERE translate(trim(listed.diagnosis_description, ' '), $_capitals)
                = nullif(translate(trim(usual_description, ' '), $_capitals), ''))
       ) AS suggested_code
FROM uses
