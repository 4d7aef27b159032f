WITH typed AS ($_batches)
SELECT *, $_age_group AS age_group FROM ($_cleaned)
