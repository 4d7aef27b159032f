-- The text records of a relation named cells, cast to their types.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN try_cast(regexp_extract(age, '[+-]?[0-9]+') AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(diagnosis_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND NOT contains(diagnosis_date, '0000-')
         THEN try_cast(trim(diagnosis_date, ' ') AS DATE) END AS diagnosis_date
)
FROM cells
