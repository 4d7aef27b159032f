WITH stored AS (
    WITH typed AS ($_batches) FROM ($_table_rows)
), expected AS (
    WITH typed AS (SELECT * EXCLUDE (resent_at) FROM ($replace_resent_days)) FROM ($_table_rows)
), counted AS (
    SELECT *, 'stored' AS kind FROM stored
    UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT ALL FROM stored)
    UNION ALL SELECT *, 'surplus' FROM (FROM stored EXCEPT ALL FROM expected)
    UNION ALL SELECT *, 'final' FROM expected
    UNION ALL SELECT NULL, 'trend', NULL, 'listed'
    UNION ALL SELECT batch_date, unnest(['ratio', 'disease', 'age', 'flag']), NULL, 'listed'
    FROM expected WHERE table_name = 'report'
)
SELECT batch_date, table_name,
       count(*) FILTER (kind = 'stored') AS stored_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'surplus') AS surplus_rows,
       count(*) FILTER (kind = 'final') AS final_rows
FROM counted
GROUP BY ALL
