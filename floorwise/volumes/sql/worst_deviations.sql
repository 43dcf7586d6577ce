-- uses: standards_export_job
SELECT sk_name,
       row_number() OVER (
           PARTITION BY sk_name
           ORDER BY deviation_pct DESC, construction_object_id, section, floor_title)::INT AS rank_no,
       construction_object_id, object_name, section, floor_title, total, standard, deviation_pct
FROM standards_export_job
WHERE deviation_pct IS NOT NULL AND morphotype <> 'Не заполнено' AND floor_type <> 'Не заполнено'
QUALIFY rank_no <= 10
