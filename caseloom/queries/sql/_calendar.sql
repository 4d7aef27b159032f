SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
FROM diagnoses
