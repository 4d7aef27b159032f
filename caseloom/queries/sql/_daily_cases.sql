SELECT diagnosis_code, diagnosis_date, count(*) AS n FROM ($_dated_diagnoses) GROUP BY ALL
