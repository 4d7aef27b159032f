SELECT * EXCLUDE (side),
       count(*) FILTER (side = 'old') AS old_copies,
       count(*) FILTER (side = 'new') AS new_copies
FROM (
    SELECT *, 'old' AS side FROM ($_batches) WHERE batch_date IN (SELECT file_date FROM resent_rows)
    UNION ALL BY NAME
    SELECT * EXCLUDE (resent_at) RENAME (file_date AS batch_date), 'new' AS side
    FROM ($_winning_resends)
)
GROUP BY ALL
HAVING old_copies <> new_copies
