-- Half-up rounding in whole numbers, because 23 / 40 as a double is just below 0.575.
SELECT batch_date, diagnosis_code,
       ((200 * male_rows + female_rows) // (2 * female_rows))::DOUBLE / 100 AS ratio
FROM ($gender_counts)
