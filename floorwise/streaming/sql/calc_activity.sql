SELECT make_timestamp(epoch_us(created_at))::DATE AS calc_day, calc_type, count(*) AS calc_count,
       count(*) FILTER (recognized = false) AS unrecognized,
       count(DISTINCT model_version_id) AS versions
FROM calcs
WHERE created_at IS NOT NULL
GROUP BY ALL
