"""DuckDB statements for the queries that compute the same tables from two sets of inputs."""

from courselake.crosscheck import get_crosscheck_sql, build_standalone_sql
from courselake.reports import REPORTS


def with_next_students(statement: str) -> str:
    """Build standalone SQL that runs the statement against the next student export."""
    return build_standalone_sql(
        statement, raw_students="SELECT * FROM raw_students_next"
    )


_FAULTS_SQL = """
SELECT table_name, reason, regexp_extract(rejected_data, ':([^,]*)', 1) AS id FROM audit_rejections
"""
FAULT_TURNOVER = f"""
SELECT table_name, reason, count(*) FILTER (WHERE earlier.id IS NULL) AS new_faults,
    count(*) FILTER (WHERE earlier.id = later.id) AS lasting_faults,
    count(*) FILTER (WHERE later.id IS NULL) AS gone_faults
FROM ({build_standalone_sql(_FAULTS_SQL)}) AS earlier
FULL JOIN ({with_next_students(_FAULTS_SQL)}) AS later USING (table_name, reason, id)
GROUP BY ALL
"""

_REPORT_TOTALS_TEMPLATE = """
SELECT '{0}' AS report, unnest(['local', 'remote']) AS target, count(*) AS row_count,
    coalesce(fsum(figures), 0) AS figure_sum
FROM (SELECT list_sum([*COLUMNS('total|count|score|percentage|students')]::DOUBLE[]) AS figures
      FROM (SELECT *, 0 AS no_total FROM {0}))
"""
REPORT_TOTALS_AFTER_INCREMENT = build_standalone_sql(
    "UNION ALL".join(map(_REPORT_TOTALS_TEMPLATE.format, REPORTS)),
    silver_enrollment=get_crosscheck_sql("enrollment_upsert"),
    silver_payments=build_standalone_sql(
        "SELECT * FROM silver_payments UNION ALL BY NAME SELECT * FROM incremental_payment_load"
    ),
)
