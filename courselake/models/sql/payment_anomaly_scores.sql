WITH payments AS (
    SELECT p.*, price, amount::DOUBLE / price::DOUBLE AS share,
        (SELECT count(*) FROM silver_enrollment e
         WHERE e.student_id = p.student_id AND e.course_id = p.course_id) AS enrollments
    FROM silver_payments p JOIN silver_courses USING (course_id)
), peers AS (
    SELECT payment_id, share, unnest(['student', 'course', 'method']) AS kind,
        unnest([student_id::VARCHAR, course_id::VARCHAR, method]) AS peer
    FROM payments
), deviations AS (
    SELECT payment_id, kind, count(*) OVER other AS n,
        coalesce(abs(share - avg(share) OVER other)
            / sqrt((n * var_pop(share) OVER other + 3 * 0.0625) / (n + 3)), 0) AS deviation
    FROM peers
    WINDOW other AS (PARTITION BY kind, peer
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), signs AS (
    SELECT payment_id, student_id, course_id, amount, method,
        deviation['student'] AS student_deviation, deviation['course'] AS course_deviation,
        deviation['method'] AS method_deviation,
        ln(count(*) OVER (PARTITION BY student_id)
            / count(*) OVER (PARTITION BY student_id, method)) AS method_surprise,
        greatest(0, log2((sum(amount) OVER (PARTITION BY student_id, course_id))::DOUBLE
            / (price * greatest(enrollments, 1))::DOUBLE)) AS overpayment,
        (enrollments = 0)::DOUBLE AS unenrolled
    FROM payments
    JOIN (SELECT payment_id, map(list(kind), list(deviation)) AS deviation
          FROM deviations GROUP BY payment_id) USING (payment_id)
)
SELECT *,
    student_deviation + course_deviation + method_deviation + method_surprise + overpayment
        + unenrolled AS anomaly_score,
    CASE WHEN anomaly_score > 1e-6 THEN greatest(
        (round(student_deviation, 6), 'student_deviation'),
        (round(course_deviation, 6), 'course_deviation'),
        (round(method_deviation, 6), 'method_deviation'),
        (round(method_surprise, 6), 'method_surprise'),
        (round(overpayment, 6), 'overpayment'),
        (unenrolled, 'unenrolled'))[2] END AS main_cause
FROM signs
