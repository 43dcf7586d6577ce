-- uses: volume_elements
SELECT calc_id, coalesce(sk_name, 'Не заполнено') AS sk_name, count(*) AS elements,
       coalesce(sum(volume), 0) AS volume, coalesce(sum(area), 0) AS area
FROM volume_elements
GROUP BY ALL
