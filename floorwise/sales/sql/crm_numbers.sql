SELECT cell, TRY_CAST(cell AS DOUBLE) AS number,
       CASE WHEN number = trunc(number) THEN TRY_CAST(number AS INT) END AS whole
FROM (
    SELECT DISTINCT unnest([section_int, floor_no, flat_index, rooms, total_area, area_no_balcony,
                            balcony_area, loggia_area, terrace_area]) AS cell
    FROM crm_export
)
WHERE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
