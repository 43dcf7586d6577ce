SELECT v.model_version_id, v.model_id, count(c.calc_id) AS timely_calcs,
       min(epoch_us(c.created_at) - epoch_us(v.created_at)) // 1000000 AS first_delay_seconds,
       count(c.calc_id) = 0 AS is_overdue
FROM model_versions v
LEFT JOIN calcs c ON c.model_version_id = v.model_version_id
 AND epoch_us(c.created_at) - epoch_us(v.created_at) BETWEEN 0 AND 86400000000
GROUP BY ALL
