WITH classed AS (
    SELECT file_date, 'age' AS trait, if(age IS NULL, 'unknown', $_age_group) AS class
    FROM diagnoses
    UNION ALL
    SELECT file_date, 'gender', if(gender IN ('M', 'F'), gender, 'other') FROM diagnoses
),
sizes AS (
    SELECT day, trait, class,
           count(*) FILTER (file_date = day) AS own, count(*) FILTER (file_date < day) AS earlier
    FROM ($_calendar) JOIN classed ON file_date BETWEEN day - 7 AND day
    GROUP BY ALL
),
gaps AS (
    SELECT day, trait, own,
           abs(own / nullif(sum(own) OVER mix, 0) - earlier / nullif(sum(earlier) OVER mix, 0))
               AS gap
    FROM sizes
    WINDOW mix AS (PARTITION BY day, trait)
)
SELECT day AS batch_date, coalesce(sum(own) FILTER (trait = 'age'), 0)::BIGINT AS records,
       sum(gap) FILTER (trait = 'age') / 2 AS age_shift,
       sum(gap) FILTER (trait = 'gender') / 2 AS gender_shift,
       records = 0 OR coalesce(round(greatest(age_shift, gender_shift), 12) > 0.25, false) AS alert
FROM ($_calendar) LEFT JOIN gaps USING (day)
GROUP BY day
