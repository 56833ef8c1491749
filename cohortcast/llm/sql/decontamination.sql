WITH texts AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
),
items AS (SELECT item_id, words, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT DISTINCT item_id, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS places(place)
),
doc_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM doc_words
),
passages AS (
    SELECT doc_id, place, size, array_to_string(words[:size], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
