-- Every row of the seven tables of a relation named typed, with its values as one text.
WITH cleaned AS ($_cleaned), genders AS (
    SELECT batch_date, diagnosis_code, nullif(count(*) FILTER (gender = 'M'), 0) AS males,
           nullif(count(*) FILTER (gender = 'F'), 0) AS females
    FROM cleaned
    GROUP BY ALL
)
SELECT batch_date, 'archive' AS table_name, to_json(r)::VARCHAR AS cells FROM typed r
UNION ALL
SELECT batch_date, 'report', to_json(r)::VARCHAR FROM ($_report) r
UNION ALL
SELECT batch_date, 'ratio', to_json(r)::VARCHAR
FROM (SELECT batch_date, diagnosis_code, (200 * males + females) // (2 * females) FROM genders) r
UNION ALL
SELECT batch_date, 'disease', to_json(r)::VARCHAR
FROM (SELECT batch_date, diagnosis_description, count(*) FROM cleaned GROUP BY ALL) r
UNION ALL
SELECT batch_date, 'age', to_json(r)::VARCHAR
FROM (
    SELECT batch_date, $_age_group AS age_group, diagnosis_description, diagnosis_code, count(*)
    FROM cleaned
    GROUP BY ALL
) r
UNION ALL
SELECT batch_date, 'flag', to_json(r)::VARCHAR
FROM (SELECT batch_date, patient_id, age, gender, diagnosis_description FROM cleaned) r
UNION ALL
SELECT NULL, 'trend', to_json(r)::VARCHAR
FROM (SELECT diagnosis_description, dayofweek(diagnosis_date), count(*) FROM typed GROUP BY ALL) r
