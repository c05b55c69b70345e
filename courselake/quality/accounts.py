"""Detect duplicate student accounts. Text is trimmed and lowercased before comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.text import fold
from courselake.operators.components import connected_components
from courselake.operators.frames import union_by_name
from courselake.operators.similar_text import find_pairs_within_one_edit
from courselake.operators.skew import skew_aware_join, with_group_totals
from courselake.storage.scratch import materialize

_MATCH_KEYS = (["email"], ["name", "city"])


def near_duplicate_students(students: DataFrame) -> DataFrame:
    """Return account pairs in the same city whose names have an edit distance of at most one."""
    normalized_df = _normalize_text_columns(students, "name", "city").dropna()
    candidates = materialize(
        normalized_df.selectExpr("student_id AS id", "city AS block", "name AS text")
    )
    return find_pairs_within_one_edit(candidates).toDF(
        "student_id_a", "student_id_b", "distance"
    )


def duplicate_account_groups(students: DataFrame) -> DataFrame:
    """Group accounts into connected components, matching on email or on both name and city.

    Return each student with their group's ID (its minimum student ID) and size.
    """
    accounts = materialize(_normalize_text_columns(students, "email", "name", "city"))
    edges = union_by_name(_links(accounts, match_keys) for match_keys in _MATCH_KEYS)
    groups = with_group_totals(
        materialize(connected_components(edges)),
        ["component"],
        {"group_id": F.min("node"), "group_size": F.count("*")},
        spread_by=["node"],
    )
    return accounts.join(groups, F.expr("student_id = node"), "left").selectExpr(
        "student_id",
        "coalesce(group_id, student_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _normalize_text_columns(students: DataFrame, *columns: str) -> DataFrame:
    normalized_columns = (
        F.nullif(fold(F.col(name)), F.lit("")).alias(name) for name in columns
    )
    return students.select("student_id", *normalized_columns)


def _links(accounts: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link accounts that share match keys to their minimum ID, avoiding an edge for every pair."""
    non_null_accounts = accounts.dropna(subset=match_keys)
    duplicate_keys = (
        non_null_accounts.groupBy(*match_keys)
        .agg(F.min("student_id").alias("smallest_id"), F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    matched_df = skew_aware_join(
        non_null_accounts, duplicate_keys, match_keys, spread_by=["student_id"]
    )
    return matched_df.selectExpr("student_id AS a", "smallest_id AS b")
