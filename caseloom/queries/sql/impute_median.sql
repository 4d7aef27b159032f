SELECT * REPLACE (coalesce(age, trunc(median(age) OVER (PARTITION BY batch_date))::INTEGER) AS age)
FROM ($drop_null_key)
