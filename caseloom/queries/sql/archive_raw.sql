SELECT file_date AS batch_date, patient_id, age, gender, diagnosis_code, diagnosis_description,
       diagnosis_date, 'note=' || note AS extra_cells
FROM intake_rows
