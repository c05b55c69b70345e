import json
from datetime import date

import pytest

from courselake.cleaning.orders import validate_orders, build_order_rules
from courselake.cleaning.tables import CleaningRun
from courselake.entities import COURSES, ENTITIES
from courselake.operators.rules import kept
from courselake.storage.audit import AUDIT_TABLE
from tests.samples import DIRTY_ROWS, EXPECTED_VIOLATIONS, EXPECTED_VALID_ROWS
from tests.support import make_df, make_raw_tables, collect_sorted

DEFAULT_DATE = date(2024, 1, 1)


@pytest.fixture(scope="module")
def cleaning(spark):
    repartitioned = {
        entity: df.repartition(3)
        for entity, df in make_raw_tables(spark, DIRTY_ROWS).items()
    }
    return CleaningRun.of(repartitioned)


@pytest.fixture(scope="module")
def hits(cleaning):
    return {row[:3]: json.loads(row[3]) for row in collect_sorted(cleaning.audit())}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_and_validation_keep_same_rows(cleaning, entity):
    assert collect_sorted(cleaning.silver.table(entity)) == EXPECTED_VALID_ROWS[entity]
    assert (
        collect_sorted(kept(cleaning.verdicts(entity)), *entity.columns)
        == EXPECTED_VALID_ROWS[entity]
    )


def test_audit_covers_every_rule_and_excludes_duplicates(hits):
    assert list(hits) == EXPECTED_VIOLATIONS


def test_violation_payload_reflects_only_earlier_fixes(hits):
    assert hits["students", 5, "Whitespace in email"]["email"] == " bo@example.com"
    assert hits["students", 5, "Invalid casing in name"] == {
        "student_id": 2,
        "name": "bo o'neil",
        "email": "bo@example.com",
        "city": "Oslo",
        "signup_date": None,
    }
    assert hits["courses", 4, "Non-numeric price"]["category"] == "Data"
    assert hits["courses", 5, "Price out of range [50,500]"]["category"] == "data"


def test_payment_method_is_normalized_starting_at_its_rule(hits):
    assert hits["payments", 5, "Amount out of range [50,500]"]["method"] == " crypto"
    assert hits["payments", 6, "Invalid method enum"]["method"] == "Net Banking"
    assert hits["payments", 8, "Invalid FK student_id/course_id"]["method"] == "Cash"


def test_error_lists_missing_columns(spark):
    raw_tables = make_raw_tables(spark, DIRTY_ROWS)
    with pytest.raises(ValueError, match="category, price"):
        CleaningRun.of(
            {COURSES: raw_tables[COURSES].drop("price", "category")}
        ).verdicts(COURSES)


def test_order_validation_does_not_drop_rows_with_nulls(spark, warehouse):
    orders_df = make_df(
        spark,
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double,"
        " o_orderdate date, o_orderpriority string",
        [
            (1, 1, "O", 5000.0, DEFAULT_DATE, "low"),
            (2, None, None, None, None, None),
            (3, 1, "O", 6000.0, DEFAULT_DATE, "\xa0\t"),
            (4, 1, "O", float("nan"), DEFAULT_DATE, "low"),
            (5, 1, None, 6000.0, DEFAULT_DATE, "low"),
            (6, None, "F", 6000.0, DEFAULT_DATE, "low"),
            (7, 2, "F", 6000.0, DEFAULT_DATE, "low"),
        ],
    )
    customers_df = make_df(
        spark, "c_custkey long, c_acctbal double", [(1, 0.0), (2, -1.0)]
    )
    assert collect_sorted(
        validate_orders(
            warehouse, orders_df, build_order_rules(orders_df, customers_df)
        )
    ) == [
        (1, True, None),
        (2, False, "Missing date"),
        (3, False, "Missing priority"),
        (4, False, "Price out of range"),
        (5, False, "Invalid status"),
        (6, False, "Invalid customer"),
        (7, False, "Invalid customer"),
    ]
    assert collect_sorted(warehouse.read(AUDIT_TABLE), "row_no") == [
        (key,) for key in range(2, 8)
    ]
