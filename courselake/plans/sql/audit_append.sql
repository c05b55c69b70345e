-- Without the id, whose values are open.
SELECT if(export = 'current', TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01') AS run_ts,
    * EXCLUDE (export)
FROM student_hits
