-- uses: volume_elements
SELECT * FROM (
    SELECT calc_id, element_id, sk_name, thickness, area, volume,
           area * thickness / 1000 AS expected_volume,
           CASE WHEN thickness > 0 AND area > 0 AND volume > 0
                THEN round(log10(volume / expected_volume))::INT END AS power_of_ten
    FROM volume_elements
    WHERE sk_name IS NOT NULL
)
WHERE power_of_ten <> 0 AND greatest(volume / expected_volume, expected_volume / volume) >= 9.5
