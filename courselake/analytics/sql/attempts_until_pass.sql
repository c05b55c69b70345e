WITH histories AS (
    SELECT student_id, course_id,
        list(score ORDER BY attempt_date NULLS LAST, assessment_id) AS scores,
        list(attempt_date ORDER BY attempt_date NULLS LAST, assessment_id) AS days
    FROM silver_assessment
    GROUP BY ALL
)
SELECT student_id, course_id, len(scores) AS attempts,
    (scores[-1] - scores[1])::DECIMAL(18, 2) AS score_gain,
    list_position(list_transform(scores, lambda s: s >= 70), true)::BIGINT AS attempts_to_pass,
    (days[attempts_to_pass] - days[1])::INTEGER AS days_to_pass
FROM histories
