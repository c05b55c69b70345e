WITH states AS (
    SELECT enrollment_id, NULL::TIMESTAMP AS changed_at, status FROM silver_enrollment
    UNION ALL
    SELECT enrollment_id, changed_at, arg_max(status, update_id)
    FROM judged_updates WHERE is_valid AND changed_at IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY enrollment_id ORDER BY changed_at NULLS FIRST)
)
SELECT enrollment_id, (row_number() OVER history)::INTEGER AS version_no, status,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY enrollment_id ORDER BY changed_at NULLS FIRST)
