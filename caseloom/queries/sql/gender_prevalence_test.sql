WITH counts AS (
    SELECT diagnosis_code, count(*) FILTER (gender = 'M') AS male_rows,
           count(*) FILTER (gender = 'F') AS female_rows,
           nullif(sum(male_rows) OVER (), 0) AS males,
           nullif(sum(female_rows) OVER (), 0) AS females,
           (male_rows + female_rows) / (males + females) AS p
    FROM diagnoses
    WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL AND gender IN ('M', 'F')
    GROUP BY diagnosis_code
)
SELECT diagnosis_code, male_rows, female_rows,
       (male_rows / males) / nullif(female_rows / females, 0) AS relative_rate,
       (male_rows / males - female_rows / females)
           / nullif(sqrt(p * (1 - p) * (1 / males + 1 / females)), 0) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'M' WHEN z_score < -1.96 THEN 'F' ELSE 'none' END AS leaning
FROM counts
