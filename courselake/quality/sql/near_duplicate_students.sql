-- Names are one edit apart if their common start and end leave at most one character of the longer.
-- DuckDB's own distance counts bytes, so it serves only to thin out the pairs first.
WITH pairs AS (
    SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, a.name AS x, b.name AS y
    FROM folded_accounts a JOIN folded_accounts b USING (city)
    WHERE a.student_id < b.student_id
        AND CASE WHEN abs(length(a.name) - length(b.name)) <= 1
            THEN levenshtein(a.name, b.name) <= 4 END
)
SELECT student_id_a, student_id_b, (x <> y)::INTEGER AS distance
FROM pairs
WHERE list_bool_or(list_transform(range(greatest(length(x), length(y))), lambda i:
    left(x, i) = left(y, i)
    AND right(x, greatest(length(x), length(y)) - i - 1)
        = right(y, greatest(length(x), length(y)) - i - 1)))
