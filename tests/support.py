"""Helpers for building test DataFrames and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courselake.cleaning.tables import Silver, typed
from courselake.entities import ENTITIES, Entity
from courselake.operators.frames import create_small_df

# Limit the number of examples: each one is a batch of values and triggers a Spark job.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_raw_table(
    spark: SparkSession, entity: Entity, rows: Iterable[Sequence], first_row_no: int = 1
) -> DataFrame:
    """Build a raw table with rows numbered in input order and values cast to strings."""
    numbered_rows = [
        (row_no, *(None if value is None else str(value) for value in row))
        for row_no, row in enumerate(rows, start=first_row_no)
    ]
    return make_df(spark, entity.raw_schema.toDDL(), numbered_rows)


def make_raw_tables(
    spark: SparkSession, rows: Mapping[Entity, Sequence]
) -> dict[Entity, DataFrame]:
    return {
        entity: make_raw_table(spark, entity, rows.get(entity, []))
        for entity in ENTITIES
    }


def make_silver(spark: SparkSession, rows: Mapping[Entity, Sequence]) -> Silver:
    """Build silver tables containing exactly the given rows."""
    return Silver(
        lambda entity: typed(
            make_raw_table(spark, entity, rows.get(entity, [])), entity
        ).drop("row_no")
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `data_dir` with DuckDB; return column names and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.execute(sql)
        return [column[0] for column in result.description], sort_rows(
            result.fetchall()
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    actual = collect_sorted(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
