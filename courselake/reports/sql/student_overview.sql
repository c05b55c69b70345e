SELECT * FROM silver_students
