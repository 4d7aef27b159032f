-- Each step keeps the patients' sets that are frequent, and extends them by a frequent pair.
WITH has AS ($_patient_diseases),
totals AS (SELECT count(DISTINCT patient_id) AS n, greatest(5, n / 1000) AS enough FROM has),
twos AS (
    SELECT patient_id, a.code AS code_1, b.code AS code_2
    FROM has a JOIN has b USING (patient_id)
    WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY code_1, code_2) >= (SELECT enough FROM totals)
),
threes AS (
    SELECT twos.*, more.code_2 AS code_3
    FROM twos JOIN twos more ON more.patient_id = twos.patient_id AND more.code_1 = twos.code_2
    QUALIFY count(*) OVER (PARTITION BY twos.code_1, twos.code_2, code_3)
        >= (SELECT enough FROM totals)
),
fours AS (
    SELECT threes.*, more.code_3 AS code_4
    FROM threes JOIN threes more
        ON more.patient_id = threes.patient_id
       AND more.code_1 = threes.code_2 AND more.code_2 = threes.code_3
)
SELECT code_1, code_2, code_3, code_4, set_size, count(*) AS patients,
       count(*) / (SELECT n FROM totals) AS support
FROM (
    SELECT *, 2 AS set_size FROM twos
    UNION ALL BY NAME SELECT *, 3 AS set_size FROM threes
    UNION ALL BY NAME SELECT *, 4 AS set_size FROM fours
)
GROUP BY code_1, code_2, code_3, code_4, set_size
HAVING count(*) >= (SELECT enough FROM totals)
