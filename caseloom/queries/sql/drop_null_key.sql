SELECT * FROM ($_typed_intake) WHERE patient_id IS NOT NULL
