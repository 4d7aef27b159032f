SELECT batch_date, patient_id, age, gender, diagnosis_description,
       if(age >= 60, 'Y', 'N') AS senior_citizen_flag
FROM ($age_bands)
