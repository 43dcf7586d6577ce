-- uses: premise_parts
SELECT destination AS sale_group, * FROM premise_parts
WHERE destination IN ('Жилье', 'Ритейл', 'Кладовки') AND (sale_type IS NULL OR sale_type <> 'МОП')
UNION ALL
SELECT 'Паркинг', * FROM premise_parts WHERE room_kind = 'Машино-место'
