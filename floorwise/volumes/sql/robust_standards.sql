-- uses: floor_sums
WITH RECURSIVE kept AS (
    SELECT sk_name, morphotype, floor_type, total, 0 AS pass FROM floor_sums
    UNION ALL
    SELECT sk_name, morphotype, floor_type, total, pass + 1
    FROM (
        SELECT *, abs(total - avg(total) OVER w) > 3 * stddev_pop(total) OVER w + 0.000001 AS is_out
        FROM kept WHERE pass < 20
        WINDOW w AS (PARTITION BY sk_name, morphotype, floor_type)
    )
    QUALIFY NOT is_out AND bool_or(is_out) OVER (PARTITION BY sk_name, morphotype, floor_type)
)
SELECT sk_name, morphotype, floor_type, max(size) AS floors, min(size) AS kept_floors,
       max(pass) AS rounds, arg_max(mean, pass) AS robust_standard
FROM (
    SELECT sk_name, morphotype, floor_type, pass, count(*) AS size, avg(total) AS mean
    FROM kept GROUP BY ALL
)
GROUP BY ALL
