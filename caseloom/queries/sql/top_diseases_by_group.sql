SELECT age_group, gender,
       row_number() OVER (
           PARTITION BY age_group, gender ORDER BY count DESC, disease NULLS FIRST
       )::INTEGER AS place,
       disease, count, count / sum(count) OVER (PARTITION BY age_group, gender) AS share
FROM (
    SELECT age_group, gender, diagnosis_description AS disease, count(*) AS count
    FROM ($age_bands)
    WHERE gender IN ('M', 'F')
    GROUP BY ALL
)
QUALIFY place <= 3
