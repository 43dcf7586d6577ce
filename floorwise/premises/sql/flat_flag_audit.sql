-- uses: flat_parts, window_orientation
WITH flats AS (
    SELECT p.calc_id, p.premise_no,
           [min(has_duplex) > 0, min(has_balcony) > 0, min(has_three_sides) > 0] AS claims,
           [count(DISTINCT floor) >= 2, bool_or(name LIKE '%Балкон%'), max(side_count) >= 3] AS facts
    FROM flat_parts p
    LEFT JOIN window_orientation w ON w.calc_id = p.calc_id AND w.room_no = p.premise_no
    WHERE p.premise_no IS NOT NULL
    GROUP BY p.calc_id, p.premise_no
)
SELECT * FROM (
    SELECT calc_id, premise_no, unnest(['has_duplex', 'has_balcony', 'has_three_sides']) AS flag,
           coalesce(unnest(claims), false) AS declared, coalesce(unnest(facts), false) AS observed
    FROM flats
)
WHERE declared <> observed
