SELECT batch_date,
       row_number() OVER (
           PARTITION BY batch_date ORDER BY count DESC, disease NULLS FIRST
       )::INTEGER AS place,
       disease, count
FROM (
    SELECT batch_date, diagnosis_description AS disease, count(*) AS count
    FROM ($_batches)
    WHERE patient_id IS NOT NULL
    GROUP BY GROUPING SETS ((batch_date, disease), (disease))
)
QUALIFY place <= 3
