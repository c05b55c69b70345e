WITH placed AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(words, lambda word, i: {
            place: i - 1,
            label: CASE
                WHEN word IN ('mit', 'apache') AND words[i + 1] = 'license' THEN word
                WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license'
                    THEN 'gpl'
            END}),
        lambda hit: hit.label IS NOT NULL) AS hits
    FROM folded_documents
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].place AS first_word,
    hits[-1].place AS last_word, coalesce(array_to_string(
        list_sort(list_distinct(list_transform(hits, lambda hit: hit.label))), ','), '') AS base_labels
FROM placed
