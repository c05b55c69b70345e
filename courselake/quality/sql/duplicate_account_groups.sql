WITH RECURSIVE links AS (
    SELECT a.student_id AS a, b.student_id AS b
    FROM folded_accounts a JOIN folded_accounts b USING (email)
    UNION
    SELECT a.student_id, b.student_id
    FROM folded_accounts a JOIN folded_accounts b USING (name, city)
), reach AS (
    SELECT student_id, student_id AS reached FROM folded_accounts
    UNION
    SELECT student_id, b FROM reach JOIN links ON a = reached
)
SELECT student_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
