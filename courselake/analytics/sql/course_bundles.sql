-- Grows each frequent set by one larger course id at a time, carrying its students along.
WITH RECURSIVE taken AS (SELECT DISTINCT student_id, course_id FROM silver_enrollment),
needed AS (SELECT greatest(5, (count(DISTINCT student_id) + 199) // 200) AS support FROM taken),
sets AS (
    SELECT [course_id] AS ids, list(student_id) AS takers
    FROM taken GROUP BY course_id HAVING count(*) >= (SELECT support FROM needed)
    UNION ALL
    SELECT list_append(ids, course_id), list(student_id)
    FROM (SELECT ids, unnest(takers) AS student_id FROM sets) JOIN taken USING (student_id)
    WHERE course_id > ids[-1]
    GROUP BY ids, course_id HAVING count(*) >= (SELECT support FROM needed)
)
SELECT array_to_string(ids, ',') AS course_ids, len(ids)::INTEGER AS course_count,
    len(takers) AS students
FROM sets
WHERE len(ids) > 1
