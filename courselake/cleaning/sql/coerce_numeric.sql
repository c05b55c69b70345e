SELECT row_no, payment_id, student_id, course_id, amount FROM judged_payments
