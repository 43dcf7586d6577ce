-- uses: premise_parts
WITH marked AS (
    SELECT calc_id, section_no, coalesce(part_area, 0) AS area,
           room_kind = 'МОП' AND section_no NOT ILIKE '%паркинг%' AS in_house,
           room_kind = 'МОП' AND section_no ILIKE '%паркинг%' AS in_car_park,
           name IN ('Автостоянка', 'Рампа', 'Въездная-выездная полоса') AS is_hall,
           room_kind = 'Машино-место' AS is_space,
           destination = 'Техническое' AS is_technical
    FROM premise_parts WHERE section_no IS NOT NULL
), sums AS (
    SELECT calc_id, section_no,
           [sum(1) FILTER (in_house), sum(1) FILTER (in_car_park), sum(1) FILTER (is_hall),
            sum(area) FILTER (in_house)] AS common,
           [sum(area) FILTER (in_car_park), sum(area) FILTER (is_hall)] AS with_spaces,
           sum(area) FILTER (is_space) AS spaces,
           [sum(1) FILTER (is_technical), sum(area) FILTER (is_technical)] AS technical
    FROM marked GROUP BY calc_id, section_no
)
SELECT calc_id, section_no, unnest(range(41, 49))::INT AS measure_no,
       unnest(common || [
           CASE WHEN gross IS NULL AND spaces IS NULL THEN NULL
                WHEN gross > spaces THEN round(gross - spaces, 6)
                ELSE 0 END FOR gross IN with_spaces] || technical) AS amount
FROM sums
