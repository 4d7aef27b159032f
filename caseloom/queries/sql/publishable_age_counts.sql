WITH cells AS (
    SELECT diagnosis_code, age_group, count(*) AS n, count(DISTINCT patient_id) AS patients
    FROM ($age_bands)
    WHERE diagnosis_code IN (SELECT diagnosis_code FROM diagnosis_codes)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER smallest AS place, sum(patients) OVER smallest AS together
    FROM cells
    WINDOW smallest AS (PARTITION BY diagnosis_code ORDER BY patients, age_group)
),
-- The number of a disease's smallest cells to hide, or null if even all of them are too few.
plans AS (
    SELECT diagnosis_code, sum(n)::BIGINT AS total, count(*) FILTER (patients < 5) AS small,
           if(small = 0, 0, min(place) FILTER (place >= 2 AND together >= 5)) AS hidden
    FROM ranked
    GROUP BY diagnosis_code
)
SELECT diagnosis_code, age_group, if(place > hidden AND place > small, n, NULL) AS records,
       if(hidden IS NOT NULL, total, NULL) AS disease_records
FROM ranked JOIN plans USING (diagnosis_code)
