SELECT r.* REPLACE (j.assessment_id AS assessment_id)
FROM raw_assessment r JOIN judged_assessment j USING (row_no)
WHERE j.is_first
