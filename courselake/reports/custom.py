"""User-defined reports written in SQL."""

import re

from pyspark.sql import DataFrame

from courselake.cleaning.tables import Silver
from courselake.entities import ENTITIES, Entity
from courselake.reports import Report

REVENUE_PER_CITY = """
WITH purchases AS (
    SELECT student_id, course_id, sum(amount) AS revenue
    FROM silver.payments
    GROUP BY student_id, course_id
), lanes AS (
    -- A popular course meets its students in many lanes, and so in many tasks.
    SELECT course_id, category, explode(sequence(0L, 63L)) AS lane FROM silver.courses
), per_student AS (
    SELECT p.student_id, l.category, sum(p.revenue) AS revenue
    FROM purchases p
    JOIN lanes l ON p.course_id = l.course_id AND pmod(xxhash64(p.student_id), 64) = l.lane
    GROUP BY p.student_id, l.category
)
SELECT s.city, category, count(*) AS paying_students, CAST(sum(revenue) AS double) AS total_revenue
FROM per_student JOIN silver.students s USING (student_id)
GROUP BY s.city, category
"""
_STRING_LITERAL_PATTERN = r"""\br'[^']*'|\br"[^"]*"|"(?:\\.|[^"])*"|'(?:\\.|[^'])*'"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_ENTITY_NAMES_PATTERN = "|".join(entity.name for entity in ENTITIES)
_TABLE_NAME_PATTERN = rf"(?<![\w.`])(?:silver_|(?:silver|`silver`)\.)(`?)(?P<table>{_ENTITY_NAMES_PATTERN})\1(?!\w)"
# Also match literals, comments and quoted identifiers so table names in them are not rewritten.
_TOKEN_REGEX = re.compile(
    f"{_STRING_LITERAL_PATTERN}|{_COMMENT_PATTERN}|{_TABLE_NAME_PATTERN}|`[^`]*`",
    re.IGNORECASE | re.DOTALL,
)


def make_sql_report(statement: str) -> Report:
    """Make a report from a Spark SQL query over ``silver.students``, ``silver.courses`` and so on.

    The tables are bound to this statement alone, as ``silver_students`` and so on; the dotted names
    are rewritten to those, except in literals and comments. The statement runs as a subquery,
    which refuses commands such as ``DROP TABLE``.
    """
    query = _TOKEN_REGEX.sub(
        lambda token: f"silver_{token['table']}" if token["table"] else token[0],
        statement.strip().removesuffix(";"),
    )
    query = query.replace("{", "{{").replace("}", "}}")
    referenced_entities = find_referenced_tables(statement)
    if not referenced_entities:
        raise ValueError(
            "A report must read at least one silver table, such as silver.payments"
        )

    def report(silver: Silver) -> DataFrame:
        tables = {entity.name: silver.table(entity) for entity in referenced_entities}
        ctes = ", ".join(
            f"silver_{name} AS (SELECT * FROM {{{name}}})" for name in tables
        )
        spark = silver.table(referenced_entities[0]).sparkSession
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)

    return report


def find_referenced_tables(statement: str) -> list[Entity]:
    """Return the silver tables referenced in a statement."""
    table_names = {token["table"] for token in _TOKEN_REGEX.finditer(statement.lower())}
    return [entity for entity in ENTITIES if entity.name in table_names]
