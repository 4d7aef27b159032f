SELECT * EXCLUDE (batch_date), batch_date AS file_date FROM ($_typed_intake)
