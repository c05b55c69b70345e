SELECT 'student_overview' AS report, count(*) AS row_count, NULL::DOUBLE AS revenue
FROM student_overview
UNION ALL SELECT 'students_with_no_payments', count(*), NULL FROM students_with_no_payments
UNION ALL SELECT 'student_engagement', count(*), NULL FROM student_engagement
UNION ALL SELECT 'top_students_by_score', count(*), NULL FROM top_students_by_score
UNION ALL SELECT 'students_with_active_courses', count(*), NULL FROM students_with_active_courses
UNION ALL SELECT 'students_with_courses_not_attempted', count(*), NULL
FROM students_with_courses_not_attempted
UNION ALL SELECT 'course_assessment_summary', count(*), NULL FROM course_assessment_summary
UNION ALL SELECT 'dropout_rate_per_course', count(*), NULL FROM dropout_rate_per_course
UNION ALL SELECT 'pass_fail_rate', count(*), NULL FROM pass_fail_rate
UNION ALL SELECT 'top_students_by_spending', count(*), sum(total_spent)
FROM top_students_by_spending
UNION ALL SELECT 'total_spending_per_student', count(*), sum(total_spent)
FROM total_spending_per_student
UNION ALL SELECT 'monthly_revenue_summary', count(*), sum(total_monthly_revenue)
FROM monthly_revenue_summary
UNION ALL SELECT 'course_payments_summary', count(*), sum(total_revenue)
FROM course_payments_summary
UNION ALL SELECT 'payment_method_distribution', count(*), sum(total_revenue)
FROM payment_method_distribution
UNION ALL SELECT 'revenue_per_course', count(*), sum(total_revenue) FROM revenue_per_course
