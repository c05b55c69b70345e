"""Analyze the rows that a cleaning run dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.rulebook import ORPHAN_REASON
from courselake.cleaning.tables import CleaningRun
from courselake.entities import COURSES, ENTITIES, FACTS, PAYMENTS, STUDENTS, Entity
from courselake.functions.measures import truncate_to_month
from courselake.operators.dedup import top_per_group
from courselake.operators.frames import union_by_name
from courselake.operators.rules import summarize_hits
from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import materialize


def duplicate_key_conflicts(cleaning_run: CleaningRun, entity: Entity) -> DataFrame:
    """Find duplicate keys whose rows still differ after normalization.

    ``lost_valid`` flags a key whose first row is rejected although a later one would pass.
    """
    rules = cleaning_run.rules(entity)
    versions_df = (
        rules.normalized(cleaning_run.typed(entity).dropna(subset=entity.key))
        .groupBy(*entity.columns)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    is_valid = F.isnull("reason")
    per_key_df = (
        rules.judge(versions_df)
        .groupBy(entity.key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("row_no").alias("kept_row_no"),
            (F.max(is_valid) & ~F.min_by(is_valid, "row_no")).alias("lost_valid"),
        )
    )
    return per_key_df.filter("versions > 1")


def rule_impact(cleaning_run: CleaningRun) -> DataFrame:
    """Count the rows affected by each drop rule, separating its impact from the rule order.

    ``breaking_rows`` violate the rule, ``dropped_rows`` violate it before any other rule, and
    ``recoverable_rows`` violate only this rule, so they would be kept if it were removed.
    """
    violations_df = union_by_name(
        cleaning_run.rules(entity)
        .diagnose(cleaning_run.first_rows(entity))
        .select(F.lit(entity.name).alias("table_name"), "faults")
        for entity in ENTITIES
    )
    return (
        violations_df.select("*", F.posexplode("faults").alias("position", "reason"))
        .groupBy("table_name", "reason")
        .agg(
            F.count("*").alias("breaking_rows"),
            F.count_if(F.col("position") == 0).alias("dropped_rows"),
            F.count_if(F.size("faults") == 1).alias("recoverable_rows"),
        )
    )


def orphan_causes(cleaning_run: CleaningRun) -> DataFrame:
    """Count fact rows that failed a foreign key check, by the status of their student and course.

    A parent's status is ``present``, its drop reason, or ``unknown`` if it is not in its export.
    """
    orphans_df = union_by_name(
        cleaning_run.verdicts(fact)
        .filter(F.col("reason") == ORPHAN_REASON)
        .select(F.lit(fact.name).alias("table_name"), "student_id", "course_id")
        for fact in FACTS
    )
    counts_df = materialize(orphans_df.groupBy(*orphans_df.columns).count())
    for parent, cause_col in ((STUDENTS, "student_cause"), (COURSES, "course_cause")):
        parent_status_df = cleaning_run.verdicts(parent).select(
            parent.key, F.coalesce("reason", F.lit("present")).alias(cause_col)
        )
        counts_df = skew_aware_join(
            counts_df,
            parent_status_df,
            [parent.key],
            "left",
            spread_by=orphans_df.columns,
        )
        counts_df = counts_df.fillna({cause_col: "unknown"})
    by_cause = counts_df.groupBy("table_name", "student_cause", "course_cause")
    return by_cause.agg(F.sum("count").alias("orphan_rows"))


def revenue_reconciliation(cleaning_run: CleaningRun) -> DataFrame:
    """Count and sum raw payments by month and outcome: kept, duplicate or a drop reason.

    Duplicate totals are the raw totals minus the deduplicated totals, which avoids collecting
    each key's duplicate rows.
    """
    month = truncate_to_month("payment_date").alias("payment_month")
    deduplicated_entry_cols = F.expr(
        "inline(array(struct(coalesce(reason, 'kept') AS outcome, 1 AS sign),"
        " struct('duplicate' AS outcome, -1 AS sign)))"
    )
    raw_entry_cols = [F.lit("duplicate").alias("outcome"), F.lit(1).alias("sign")]
    entries_df = union_by_name(
        [
            cleaning_run.typed(PAYMENTS).select(month, "amount", *raw_entry_cols),
            cleaning_run.verdicts(PAYMENTS).select(
                month, "amount", deduplicated_entry_cols
            ),
        ]
    )
    non_null_count = F.expr("sum(sign) FILTER (WHERE amount IS NOT NULL)")
    net_amount = F.expr("sum(if(sign > 0, amount, -amount))")
    totals_df = entries_df.groupBy("payment_month", "outcome").agg(
        F.sum("sign").alias("row_count"),
        F.when(non_null_count > 0, net_amount).alias("total_amount"),
    )
    return totals_df.filter("row_count > 0")


def review_sample(
    audit_df: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` violations per table and reason, each with its group's total count.

    Rows are ranked by a seeded hash, so the sample is independent of storage and partitioning.
    """
    group_cols = ["table_name", "reason"]
    violations_df = materialize(audit_df.select(*group_cols, "row_no"))
    sample_hash = F.xxhash64(F.lit(seed), *violations_df.columns)
    sample_df = top_per_group(
        violations_df, group_cols, [sample_hash, "row_no"], sample_size
    ).drop("place")
    return sample_df.join(summarize_hits(violations_df), group_cols)
