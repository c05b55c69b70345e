SELECT * EXCLUDE (email, courses_purchased_count) FROM top_students_by_spending
