-- uses: volumes_extract_job
SELECT sk_name, mark, sum(count(*)) OVER (PARTITION BY sk_name)::BIGINT AS type_elements,
       count(*) AS mark_elements
FROM volumes_extract_job
WHERE mark <> 'Не заполнено'
GROUP BY sk_name, mark
QUALIFY mark_elements * 50 >= type_elements
