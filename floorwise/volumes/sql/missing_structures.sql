-- uses: floor_sums, volume_standards
SELECT sk_name, construction_object_id, section, floor_title, morphotype, floor_type, measure,
       standard, floors / peer_floors AS peer_share
FROM (
    SELECT construction_object_id, section, floor_title, morphotype, floor_type,
           list(sk_name) AS present, count(*) OVER (PARTITION BY morphotype, floor_type) AS peer_floors
    FROM floor_sums
    WHERE morphotype <> 'Не заполнено' AND floor_type <> 'Не заполнено'
    GROUP BY construction_object_id, section, floor_title, morphotype, floor_type
)
JOIN volume_standards USING (morphotype, floor_type)
WHERE floors * 4 >= peer_floors * 3 AND NOT list_contains(present, sk_name)
