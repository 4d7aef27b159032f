CASE WHEN age > 70 THEN '70+' WHEN age > 60 THEN '61-70' WHEN age > 50 THEN '51-60'
     WHEN age > 40 THEN '41-50' WHEN age >= 30 THEN '30-40' ELSE 'minors' END
