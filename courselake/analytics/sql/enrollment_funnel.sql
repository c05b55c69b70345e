WITH e AS (SELECT DISTINCT course_id, student_id FROM silver_enrollment),
p AS (SELECT * FROM e SEMI JOIN silver_payments USING (course_id, student_id)),
a AS (SELECT * FROM p JOIN latest_outcomes USING (course_id, student_id))
SELECT course_id,
    (SELECT count(*) FROM e WHERE e.course_id = c.course_id) AS enrolled,
    (SELECT count(*) FROM p WHERE p.course_id = c.course_id) AS paid,
    (SELECT count(*) FROM a WHERE a.course_id = c.course_id) AS attempted,
    (SELECT count(*) FROM a WHERE a.course_id = c.course_id AND a.passed) AS passed
FROM silver_courses c
