WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), patterns AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM items
), windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM folded_documents JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM windows JOIN patterns USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM folded_documents LEFT JOIN totals USING (doc_id)
