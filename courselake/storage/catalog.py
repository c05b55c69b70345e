"""Spark catalog views that give stable names to tables whose paths change with every write."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField


def view_query(root: str, paths: Sequence[str], columns: Sequence[StructField]) -> str:
    """Build a query that selects ``columns`` from the Parquet data at ``paths`` under ``root``."""
    select_list = ", ".join(
        f"CAST({_quote_identifier(column.name) if paths else 'NULL'} AS {column.dataType.simpleString()})"
        f" AS {_quote_identifier(column.name)}"
        for column in columns
    )
    if not paths:
        return f"SELECT {select_list} WHERE false"
    path_glob = f"{_escape_glob(root)}/{{{','.join(map(_escape_glob, paths))}}}"
    return f"SELECT {select_list} FROM parquet.{_quote_identifier(path_glob)}"


def publish_view(spark: SparkSession, root: str, name: str, query: str) -> None:
    """Create or replace the ``layer.table`` view in a single statement.

    Views are resolved on every query, so unlike tables they never need a session-level refresh.
    """
    layer = name.rpartition(".")[0]
    location = f"{root}/_catalog/{layer}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(layer)} LOCATION '{location}'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(map(_quote_identifier, name.split('.')))} AS {query}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)
