WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id::VARCHAR AS item_id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
), words AS (
    SELECT row_no, item_id, is_item, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word || ' ', '') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.place, doc.place + item.size)) AS place
    FROM windows doc JOIN windows item ON doc.word = item.word AND starts_with(doc.phrase, item.phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.size = least(item.n_words, 10)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id
