SELECT * RENAME (file_date AS batch_date) FROM intake_rows
