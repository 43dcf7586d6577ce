-- uses: listed_structures
WITH unknown AS (
    SELECT row_no, string_agg(DISTINCT title, '|' ORDER BY title) AS unknown_titles
    FROM (SELECT row_no, unnest(sum_titles || group_titles) AS title FROM listed_structures)
    WHERE title NOT IN ('Количество', 'Морфотип секции', 'Тип этажа')
      AND title NOT IN (
          SELECT title FROM dict_entries
          WHERE kind IN ('recognition', 'standard', 'calculation', 'location'))
    GROUP BY row_no
)
SELECT s.row_no, s.sk_name,
       CASE WHEN s.row_no NOT IN (SELECT row_no FROM listed_structures) THEN 'incomplete'
            WHEN u.row_no IS NOT NULL THEN 'unknown_title'
            ELSE 'ok' END AS status,
       u.unknown_titles,
       EXISTS (SELECT 1 FROM listed_structures e
               WHERE e.sk_name = s.sk_name AND e.row_no < s.row_no) AS is_repeat
FROM structure_sheet s
LEFT JOIN unknown u ON u.row_no = s.row_no
