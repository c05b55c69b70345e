-- The fields of each non-empty line of each delivered file; line 0 is the header.
-- The text is cut into fields with their terminators. An open quote takes all that follows it.
WITH cut AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
        '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM payment_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM cut
), placed AS (
    SELECT file_id, position, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        regexp_full_match(token, '"(?:[^"]|"")*') AS is_open,
        count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    bool_or(is_open) AS is_open,
    list(replace(regexp_extract(written, '^"((?:[^"]|"")*)"', 1), '""', '"')
        || regexp_replace(written, '^"(?:[^"]|"")*"', '') ORDER BY position) AS fields
FROM placed
GROUP BY file_id, line
HAVING count(*) > 1 OR max(written) <> ''
