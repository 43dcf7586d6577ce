-- uses: current_premise_calcs, saleable_lots
SELECT construction_object_id, stage, premise_no, sum(amount)::BIGINT AS feature_sum,
       string_agg(flag, ',' ORDER BY place) FILTER (amount > 0) AS features
FROM (
    SELECT calc_id, premise_no, unnest(range(10)) AS place,
           unnest(['has_roof_terrace', 'has_ground_terrace', 'has_duplex', 'has_mezzanine',
                   'has_basement', 'has_second_light', 'has_own_entrance', 'has_penthouse',
                   'has_free_plan', 'has_summer_kitchen']) AS flag,
           unnest([has_roof_terrace, has_ground_terrace, has_duplex, has_mezzanine, has_basement,
                   has_second_light, has_own_entrance, has_penthouse, has_free_plan,
                   has_summer_kitchen]) AS amount
    FROM saleable_lots
    WHERE sale_group = 'Жилье' AND sale_rooms = 1
)
JOIN current_premise_calcs USING (calc_id)
GROUP BY construction_object_id, stage, premise_no
HAVING feature_sum > 0
