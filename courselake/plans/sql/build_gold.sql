SELECT report, unnest(['local', 'remote']) AS target, row_count, round(revenue, 2) AS revenue
FROM report_totals
