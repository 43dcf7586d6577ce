-- uses: flat_parts
SELECT calc_id, premise_no, count(DISTINCT floor) AS floors
FROM flat_parts
WHERE premise_no IS NOT NULL
GROUP BY calc_id, premise_no
HAVING floors >= 2
