-- uses: floor_sums
SELECT sk_name, morphotype, floor_type, count(*) AS floors, min(total) AS min_total,
       quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
       quantile_cont(total, 0.75) AS q3, max(total) AS max_total
FROM floor_sums
GROUP BY ALL
