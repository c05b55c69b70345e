SELECT course_id,
    (row_number() OVER (
        PARTITION BY course_id ORDER BY max(score) DESC, count(*), student_id))::INTEGER AS place,
    student_id, max(score) AS best_score, count(*) AS attempts
FROM silver_assessment
GROUP BY course_id, student_id
QUALIFY place <= 10
