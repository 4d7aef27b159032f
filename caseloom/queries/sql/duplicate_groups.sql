SELECT *, count(*) AS copies FROM ($_batches) GROUP BY ALL HAVING count(*) >= 3
