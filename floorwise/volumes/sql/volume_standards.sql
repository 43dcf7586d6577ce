-- uses: floor_sums
SELECT sk_name, morphotype, floor_type, measure, count(*) AS floors, avg(total) AS standard
FROM floor_sums
GROUP BY ALL
