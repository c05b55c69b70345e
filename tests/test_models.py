"""Test models and estimates against exact solutions, on holdout data and on degenerate input."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courselake.analytics import courses, estimates
from courselake.cleaning.tables import CleaningRun, clean_exports
from courselake.entities import ASSESSMENT, COURSES, ENROLLMENT, PAYMENTS, STUDENTS
from courselake.models.anomalies import score_payment_anomalies
from courselake.models.dropout import predict_dropout
from courselake.models.effects import estimate_ability_and_difficulty
from courselake.models.forecast import forecast_revenue
from courselake.models.recommendations import (
    evaluate_recommendations,
    recommend_courses,
)
from courselake.models.scores import predict_scores
from courselake.models.segments import segment_students
from courselake.quality.losses import review_sample
from courselake.storage.scratch import materialize
from tests.samples import CLEAN_ROWS
from tests.support import collect_sorted, make_silver
from tests.test_graphs import solve_pagerank


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return clean_exports(spark, data_dir).through(materialize)


def test_effects_match_closed_form_ridge_solution(silver):
    attempts = collect_sorted(silver.assessment, "student_id", "course_id", "score")
    fitted = collect_sorted(estimate_ability_and_difficulty(silver.assessment))
    effect_index = {row[:2]: index for index, row in enumerate(fitted)}
    mean = np.mean([float(score) for *_, score in attempts])
    normal_matrix = 5 * np.eye(len(effect_index))
    residual_sums = np.zeros(len(effect_index))
    for student, course, score in attempts:
        indices = [effect_index["student", student], effect_index["course", course]]
        normal_matrix[np.ix_(indices, indices)] += 1
        residual_sums[indices] += float(score) - mean

    assert [row[2] for row in fitted] == list(np.diag(normal_matrix) - 5)
    expected = mean + np.linalg.solve(normal_matrix, residual_sums)
    assert [row[3] for row in fitted] == pytest.approx(expected, abs=1e-5)


def test_course_ranks_match_exact_pagerank(silver):
    dated_df = silver.enrollment.dropna(subset="enroll_date")
    enrollments = collect_sorted(
        dated_df, "student_id", "enroll_date", "enrollment_id", "course_id"
    )
    edges = [
        (a[3], b[3], 1)
        for a, b in pairwise(enrollments)
        if a[0] == b[0] and a[3] != b[3]
    ]
    course_ids = [course for (course,) in collect_sorted(silver.courses, "course_id")]
    expected = dict(zip(course_ids, solve_pagerank(course_ids, edges)))
    assert dict(courses.course_path_rank(silver).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_score_model_beats_baseline_without_label_leakage(silver):
    result = predict_scores(silver.assessment)
    assert result.quality["rmse"] <= 0.85 * result.quality["rmse_of_the_mean"]
    predictions = dict(collect_sorted(result.rows, "assessment_id", "predicted_score"))
    assert len(predictions) == silver.assessment.where("assessment_id % 5 = 0").count()
    assert all(0 <= score <= 100 for score in predictions.values())

    masked_df = silver.assessment.withColumn(
        "score", F.expr("if(assessment_id % 5 = 0, 0, score)")
    )
    masked_predictions = dict(
        collect_sorted(
            predict_scores(masked_df).rows, "assessment_id", "predicted_score"
        )
    )
    assert masked_predictions == pytest.approx(predictions, rel=1e-9)


def test_dropout_model_meets_auc_threshold_without_label_leakage(silver):
    result = predict_dropout(silver.enrollment)
    holdout_df = result.rows.where("split = 'holdout'")
    labeled_pdf = holdout_df.join(silver.enrollment, "enrollment_id").toPandas()
    is_dropped = labeled_pdf.status == "dropped"
    probability = labeled_pdf.dropout_probability
    auc = (probability.rank()[is_dropped].mean() - (is_dropped.sum() + 1) / 2) / (
        ~is_dropped
    ).sum()
    assert auc >= 0.62
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert probability.mean() == pytest.approx(is_dropped.mean(), abs=0.05)

    masked_status = F.expr(
        "if(enrollment_id % 5 = 0 AND status <> 'active', 'dropped', status)"
    )
    masked_result = predict_dropout(
        silver.enrollment.withColumn("status", masked_status)
    )
    predictions, masked_predictions = (
        dict(run.rows.drop("split").collect()) for run in (result, masked_result)
    )
    assert masked_predictions == pytest.approx(predictions, rel=1e-9)


def test_recommendations_exclude_enrolled_courses_and_beat_popularity_baseline(silver):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for enrollment_id, student, course, *_ in collect_sorted(silver.enrollment):
        (train if enrollment_id % 5 else holdout)[student].add(course)
    student_counts = Counter(
        course for course_ids in train.values() for course in course_ids
    )
    popular = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )

    result = evaluate_recommendations(silver)
    recommendations = defaultdict(dict)
    for student, rank, course in collect_sorted(result.rows):
        recommendations[student][course] = rank

    assert recommendations.keys() == train.keys()
    hits = baseline_hits = 0
    for student, recommended in recommendations.items():
        assert list(recommended.values()) == [1, 2, 3, 4, 5] and not train[
            student
        ] & set(recommended)
        hits += len(holdout[student] & set(recommended))
        baseline_hits += len(
            holdout[student] & set([c for c in popular if c not in train[student]][:5])
        )
    assert result.quality["hits"] == hits >= 1.25 * baseline_hits


def test_recommends_all_remaining_courses_when_catalog_is_small(spark):
    silver = make_silver(spark, CLEAN_ROWS)
    recommendations_df = recommend_courses(silver.enrollment, silver.courses)
    assert collect_sorted(recommendations_df.where("student_id = 1")) == [
        (1, 1, 11),
        (1, 2, 13),
    ]


@pytest.mark.parametrize("distinct", [1, 2, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, distinct):
    students = [(i, "A", None, "Pune", None) for i in range(40)]
    payments = [(i, i, 10, 50 + i, None, "Cash") for i in range(distinct - 1)]
    segments_df = segment_students(
        make_silver(spark, {STUDENTS: students, PAYMENTS: payments})
    )
    assert {segment for _, segment in segments_df.collect()} == set(range(distinct))


def test_forecast_captures_yearly_seasonality(spark):
    months = [date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)]
    payments = [
        (
            payment_id,
            1,
            1,
            200 if payment_date.month == 12 else 100,
            payment_date,
            "Cash",
        )
        for payment_id, payment_date in enumerate(months)
    ]
    course_rows = [
        (1, "A", None, 100, None),
        (2, "B", "new", 100, None),
        (3, "C", "old", 100, None),
    ]
    payments += [
        (98, 1, 2, 500, "2025-11-05", "Cash"),
        (99, 1, 3, 500, "1970-01-01", "Cash"),
    ]
    result = forecast_revenue(
        make_silver(spark, {COURSES: course_rows, PAYMENTS: payments})
    )
    assert collect_sorted(result.rows) == [
        *(("old", month, 0, 0) for month in months[-3:]),
        *(
            (None, month, revenue, revenue)
            for month, revenue in zip(months[-3:], [100, 100, 200])
        ),
    ]
    assert result.quality == {"absolute_error": 0, "absolute_error_of_last_month": 100}


def test_forecast_beats_naive_baseline_with_enough_payments(spark):
    large_silver = clean_exports(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    metrics = forecast_revenue(large_silver).quality
    assert metrics["absolute_error"] < metrics["absolute_error_of_last_month"]


def test_models_handle_empty_training_set(spark):
    holdout_only = {
        ENROLLMENT: [(5, 1, 10, None, "dropped")],
        ASSESSMENT: [(5, 1, 10, 80, None)],
    }
    silver = make_silver(spark, holdout_only)
    assert collect_sorted(predict_dropout(silver.enrollment).rows) == [
        (5, "holdout", 0.5)
    ]
    assert collect_sorted(predict_scores(silver.assessment).rows) == [(5, 80, 50.0)]
    assert collect_sorted(forecast_revenue(silver).rows) == []


def test_injected_outlier_gets_highest_anomaly_score(spark):
    enrollment = [(i, i, 10, None, "active") for i in range(30)]
    payments = [(i, i, 10, 95 + i % 6, None, "Cash") for i in range(29)]
    payments.append((29, 29, 10, 500, None, "Upi"))
    tables = {**CLEAN_ROWS, ENROLLMENT: enrollment, PAYMENTS: payments}
    scores_df = score_payment_anomalies(make_silver(spark, tables))
    highest, second_highest = scores_df.orderBy(F.desc("anomaly_score")).take(2)
    assert (highest.payment_id, highest.main_cause) == (29, "course_deviation")
    assert highest.anomaly_score > 10 * second_highest.anomaly_score


def test_approximate_percentiles_are_observed_scores_within_rank_tolerance(silver):
    scores = defaultdict(list)
    for course, score in collect_sorted(silver.assessment, "course_id", "score"):
        scores[course].append(float(score))
    estimated = collect_sorted(estimates.estimate_score_percentiles(silver))
    assert [row[:2] for row in estimated] == [
        (course, len(values)) for course, values in scores.items()
    ]
    for course, count, *percentiles in estimated:
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            min_rank = bisect_left(scores[course], value) + 1
            max_rank = bisect_right(scores[course], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_review_sample_is_stratified_and_deterministic(spark, data_dir):
    audit_df = materialize(CleaningRun.of_exports(spark, data_dir).audit())
    sample = collect_sorted(review_sample(audit_df))
    assert sample == collect_sorted(review_sample(audit_df.repartition(5)))

    groups = defaultdict(list)
    for table_name, reason, row_no in collect_sorted(
        audit_df, "table_name", "reason", "row_no"
    ):
        groups[table_name, reason].append(row_no)
    for group, row_nos in groups.items():
        sampled = [
            row[2] for row in sample if row[:2] == group and row[3] == len(row_nos)
        ]
        assert len(sampled) == min(20, len(row_nos)) and set(sampled) <= set(row_nos)
        assert (
            len(row_nos) < 200 or sampled[0] < row_nos[len(row_nos) // 2] <= sampled[-1]
        )
