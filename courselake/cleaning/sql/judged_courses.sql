-- Every raw course, typed, with the rule that would drop it.
SELECT r.row_no, k.id AS course_id, n.text AS course_name, c.text AS category,
    p.measure AS price, i.text AS instructor,
    (c.text = lower(c.text) AND c.has_case) IS NOT TRUE AS category_flagged,
    r.row_no = min(r.row_no) OVER (PARTITION BY k.id) AS is_first,
    CASE
        WHEN k.id IS NULL THEN 'Non-numeric course_id'
        WHEN p.measure IS NULL THEN 'Non-numeric price'
        WHEN p.measure NOT BETWEEN 50 AND 500 THEN 'Price out of range [50,500]'
    END AS reason
FROM raw_courses r
LEFT JOIN number_readings k ON k.text = r.course_id
LEFT JOIN number_readings p ON p.text = r.price
LEFT JOIN text_readings n ON n.text = r.course_name
LEFT JOIN text_readings c ON c.text = r.category
LEFT JOIN text_readings i ON i.text = r.instructor
