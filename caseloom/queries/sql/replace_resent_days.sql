SELECT * FROM ($_batches) WHERE batch_date NOT IN (SELECT file_date FROM resent_rows)
UNION ALL BY NAME
SELECT * RENAME (file_date AS batch_date) FROM ($_winning_resends)
