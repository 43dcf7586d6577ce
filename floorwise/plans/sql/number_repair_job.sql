-- uses: read_premise_values, read_volume_values
WITH numeric_rows AS (
    SELECT 'premise_values' AS table_name, value_id, calc_id, element_id, code, param_value,
           0 AS family_rank, code NOT LIKE '%area' AS is_whole, if(is_whole, whole, number) AS old
    FROM read_premise_values
    WHERE code IN (
        'section_int', 'floor', 'flat_index', 'position', 'rooms', 'sale_rooms', 'part_area',
        'full_area', 'non_summer_area', 'summer_area', 'living_area', 'common_area',
        'balcony_area', 'warm_loggia_area', 'cold_loggia_area', 'terrace_area'
    ) OR starts_with(code, 'has_')
    UNION ALL
    SELECT 'volume_values', value_id, calc_id, element_id, code, param_value, family_rank, false, number
    FROM read_volume_values
    WHERE code IN ('thickness', 'volume', 'area', 'length', 'mass')
), mended AS (
    SELECT *,
           replace(regexp_replace(
               replace(replace(param_value, ' ', ''), chr(160), ''),
               CASE code WHEN 'thickness' THEN 'мм$' WHEN 'mass' THEN 'кг$'
                         ELSE '(м|м2|м²|м3|м³)$' END, ''), ',', '.') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS parsed,
           CASE WHEN NOT is_whole THEN parsed
                WHEN parsed = trunc(parsed) THEN TRY_CAST(parsed AS INT) END AS new
    FROM numeric_rows
    WHERE param_value IS NOT NULL
), cells AS (
    SELECT table_name, calc_id, code,
           count(new) FILTER (old IS NULL) AS repaired, count(*) FILTER (new IS NULL) AS cleared,
           first(old ORDER BY family_rank, value_id) AS first_old,
           first(new ORDER BY family_rank, value_id) FILTER (new IS NOT NULL) AS first_new
    FROM mended
    GROUP BY table_name, calc_id, code, element_id
)
SELECT table_name, calc_id, code, sum(repaired)::BIGINT AS repaired, sum(cleared)::BIGINT AS cleared,
       coalesce(sum(first_old), 0) AS total_before, coalesce(sum(first_new), 0) AS total_after
FROM cells
GROUP BY table_name, calc_id, code
HAVING sum(cells.repaired + cells.cleared) > 0
