SELECT if(grouping(diagnosis_code) = 0, 'c', '') || if(grouping(gender) = 0, 'g', '')
           || if(grouping(age_group) = 0, 'a', '') AS grouped_by,
       diagnosis_code, gender, age_group, count(*) AS records,
       count(DISTINCT patient_id) AS patients
FROM ($age_bands)
GROUP BY CUBE (diagnosis_code, gender, age_group)
HAVING count(*) > 0
