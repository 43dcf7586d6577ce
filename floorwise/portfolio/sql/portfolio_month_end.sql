-- uses: version_snapshots, saleable_lots
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', make_timestamp(epoch_us(min(created_at)))),
        make_timestamp(epoch_us(max(created_at))), INTERVAL 1 MONTH)) AS month
    FROM model_versions
), counting AS (
    SELECT month::DATE AS month_start, d.title AS stage, s.model_id, arg_max(s.calc_id, s.seq) AS calc_id
    FROM months
    JOIN version_snapshots s ON epoch_us(s.created_at) < epoch_us(month + INTERVAL 1 MONTH)
    JOIN bim_models m ON m.model_id = s.model_id AND m.model_type = 'premise'
    JOIN dict_entries d ON d.entry_id = m.stage_id
    WHERE m.archived_at IS NULL OR epoch_us(m.archived_at) >= epoch_us(month + INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT month_start, stage, count(DISTINCT model_id) AS models, count(premise_no) AS lots,
       coalesce(sum(parts_area), 0) AS area
FROM counting LEFT JOIN saleable_lots USING (calc_id)
GROUP BY ALL
