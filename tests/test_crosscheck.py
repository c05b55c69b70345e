"""Cross-check each query that can be expressed in SQL against its DuckDB equivalent."""

import pytest
from pyspark.sql import DataFrameWriter

from courselake.analytics import queries as analytics
from courselake.cleaning import orders
from courselake.cleaning import queries as cleaning
from courselake.crosscheck import get_crosscheck_sql
from courselake.models import queries as models
from courselake.plans import queries as plans
from courselake.quality import queries as quality
from courselake.reports import queries as reports
from courselake.sources import queries as sources
from tests.support import assert_matches_sql, physical_plan

QUERIES = [
    cleaning.audit_rejections,
    cleaning.coerce_numeric,
    cleaning.dedup_keep_first,
    cleaning.normalize_date_columns,
    cleaning.rejection_summary,
    cleaning.repair_text,
    orders.custom_rule_set,
    reports.course_assessment_summary,
    reports.course_payments_summary,
    reports.dropout_rate_per_course,
    reports.monthly_revenue_summary,
    reports.pass_fail_rate,
    reports.payment_method_distribution,
    reports.revenue_per_course,
    reports.student_engagement,
    reports.student_overview,
    reports.students_with_active_courses,
    reports.students_with_courses_not_attempted,
    reports.students_with_no_payments,
    reports.top_students_by_score,
    reports.top_students_by_spending,
    reports.total_spending_per_student,
    sources.file_manifest,
    plans.audit_replay,
    plans.build_gold,
    plans.csv_ingest,
    plans.custom_sql_report,
    plans.enrollment_upsert,
    plans.incremental_payment_load,
    plans.incremental_revenue_refresh,
    quality.approx_hot_keys,
    quality.attempts_without_enrollment,
    quality.double_charges,
    quality.duplicate_account_groups,
    quality.duplicate_key_conflicts,
    quality.late_arrivals,
    quality.near_duplicate_students,
    quality.orphan_causes,
    quality.raw_column_profile,
    quality.revenue_reconciliation,
    quality.rule_impact,
    quality.student_snapshot_diff,
    quality.unreadable_values,
    analytics.attempts_until_pass,
    analytics.cohort_retention,
    analytics.course_bundles,
    analytics.course_leaderboard,
    analytics.enrollment_funnel,
    analytics.enrollment_status_history,
    analytics.instructor_scorecard,
    analytics.outstanding_balances,
    analytics.payment_attribution,
    analytics.revenue_cube,
    analytics.rolling_course_revenue,
    analytics.student_spending_rank,
    analytics.student_summary,
    models.payment_anomaly_scores,
]
JOIN_HEAVY = [
    plans.custom_sql_report,
    reports.revenue_per_course,
    reports.students_with_courses_not_attempted,
    analytics.payment_attribution,
    quality.orphan_causes,
    models.payment_anomaly_scores,
]
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        captured_plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


@pytest.mark.parametrize(
    "query, tables, shuffles",
    [
        (reports.top_students_by_score, 3, 4),
        (reports.top_students_by_spending, 3, 5),
        (reports.students_with_active_courses, 3, 4),
        (cleaning.audit_rejections, 5, 5),
    ],
)
def test_each_raw_table_is_cleaned_once(
    spark, data_dir, written_plans, query, tables, shuffles
):
    executed_plans = physical_plan(query(spark, data_dir)) + "".join(written_plans)
    assert executed_plans.count("row_number(), 1, Partial") == tables
    assert executed_plans.count("Exchange hashpartitioning") == shuffles


def test_anomaly_scoring_shuffles_payments_for_only_one_join(
    spark, data_dir, nothing_is_small
):
    plan = physical_plan(models.payment_anomaly_scores(spark, data_dir))
    assert plan.count("FileScan parquet [payment_id") == 1
    assert plan.count("Join [student_id") == 1


def test_audit_history_matches_crosscheck_sql_excluding_ids(spark, data_dir):
    history = plans.audit_append(spark, data_dir)
    assert_matches_sql(history.drop("id"), data_dir, get_crosscheck_sql("audit_append"))
    assert history.select("id").dropna().distinct().count() == history.count()


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, data_dir
):
    plan = physical_plan(reports.monthly_revenue_summary(spark, data_dir))
    assert "email" not in plan and "instructor" not in plan
    assert plan.count("row_number(), 1, Partial") == 3
