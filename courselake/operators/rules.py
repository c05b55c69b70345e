"""Ordered data-quality rules that reject or repair rows and audit every violation.

Each rule sees only the rows that earlier rules kept, with their repairs applied. A rule set
compiles to a single query plan, so the table is read once regardless of the number of rules.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.text import has_cased_letter, strip, title_case
from courselake.operators.skew import skew_aware_join


@dataclass(frozen=True)
class Rule:
    """A data-quality check with an audit reason and an optional repair.

    A row violates the rule if ``valid`` is false or null. If the rule has a ``repair``, those
    columns are updated and the row is kept; otherwise it is rejected. A repair must not change
    valid rows. Before the check, ``prepare`` can join in required columns, and ``normalize``
    updates columns without producing an audit row.
    """

    reason: str
    valid: Column
    repair: Mapping[str, Column] = field(default_factory=dict)
    normalize: Mapping[str, Column] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def broken(self) -> Column:
        """Null-safe negation of ``valid``, so that every row either passes or fails."""
        return ~F.coalesce(self.valid, F.lit(False))

    @cached_property
    def reason_if_broken(self) -> Column:
        return F.when(self.broken, self.reason)


def reject_null(columns: Sequence[str], reason: str) -> Rule:
    """Reject rows in which any of the columns is null."""
    return Rule(reason, reduce(and_, map(F.isnotnull, columns)))


def reject_blank(column: str, reason: str) -> Rule:
    """Reject rows whose value is null, empty or only whitespace."""
    return Rule(reason, strip(F.col(column)) != "")


def reject_out_of_range(
    column: str, min_value: float, max_value: float, reason: str
) -> Rule:
    """Reject rows whose value is null, NaN or outside the inclusive range."""
    return Rule(reason, F.col(column).between(min_value, max_value))


def reject_not_in_set(column: str, allowed: Sequence[str], reason: str) -> Rule:
    """Reject rows whose value is null or has no exact match in ``allowed``."""
    return Rule(reason, F.col(column).isin(*allowed))


def normalize_enum(column: str, allowed: Sequence[str], reason: str) -> Rule:
    """Trim and title-case values without auditing, then reject those not in ``allowed``."""
    value = F.col(column)
    # Most values differ from an allowed one only in case; a lookup is cheaper than title-casing.
    title_cased = [text for text in dict.fromkeys(allowed) if text.istitle()]
    lookup = F.create_map(
        *(F.lit(part) for text in title_cased for part in (text.lower(), text))
    )
    lookup_exprs = [F.try_element_at(lookup, F.lower(value))] if title_cased else []
    normalized = F.coalesce(*lookup_exprs, title_case(strip(value)))
    return replace(
        reject_not_in_set(column, allowed, reason), normalize={column: normalized}
    )


def reject_orphans(
    parents: Mapping[str, DataFrame],
    reason: str,
    *,
    row_id: str,
    probe: DataFrame | None = None,
) -> Rule:
    """Reject rows with any unmatched foreign key, recording one violation per row.

    ``parents`` maps each foreign-key column to a single-column DataFrame of distinct valid keys.
    ``row_id`` and ``probe`` are used to salt hot keys; see :func:`skew_aware_join`.
    """
    flag_columns = {column: f"_has_{column}" for column in parents}

    def add_parent_flags(df: DataFrame) -> DataFrame:
        df = df.drop(*flag_columns.values())
        for column, parent_keys in parents.items():
            lookup_df = parent_keys.selectExpr("*", "true").toDF(
                column, flag_columns[column]
            )
            df = skew_aware_join(
                df, lookup_df, [column], "left", spread_by=[row_id], probe=probe
            )
        return df

    return replace(
        reject_null(list(flag_columns.values()), reason), prepare=add_parent_flags
    )


def repair_whitespace(column: str, reason: str) -> Rule:
    """Trim leading and trailing whitespace. Nulls are also audited and remain null."""
    value = F.col(column)
    return Rule(reason, value == strip(value), repair={column: strip(value)})


def repair_title_case(column: str, reason: str) -> Rule:
    """Title-case text. Nulls and values without cased letters are audited but left unchanged."""
    value = F.col(column)
    repaired = title_case(value)
    return Rule(
        reason, (value == repaired) & has_cased_letter(value), repair={column: repaired}
    )


def repair_lower_case(column: str, reason: str) -> Rule:
    """Lowercase text. Nulls and values without cased letters are audited but left unchanged."""
    value = F.col(column)
    repaired = F.lower(value)
    return Rule(
        reason, (value == repaired) & has_cased_letter(value), repair={column: repaired}
    )


@dataclass(frozen=True)
class RuleSet:
    """The ordered rules for one table. ``columns`` lists the columns included in audit rows."""

    table_name: str
    columns: Sequence[str]
    rules: Sequence[Rule]

    def showing(self, *columns: str) -> Self:
        """Return a copy that includes additional columns in its audit rows."""
        return replace(self, columns=[*self.columns, *columns])

    def normalized(self, df: DataFrame) -> DataFrame:
        """Apply the rules' unaudited normalizations to all rows without validating them."""
        for rule in self.rules:
            if rule.normalize:
                df = df.withColumns(dict(rule.normalize))
        return df

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the accepted rows, repaired. Cheaper than :meth:`judge` if no audit is needed."""
        columns = df.columns
        for first_rule, *other_rules in self._steps():
            df = first_rule.prepare(df) if first_rule.prepare else df
            df = (
                df.withColumns(dict(first_rule.normalize))
                if first_rule.normalize
                else df
            )
            if first_rule.repair:
                df = df.withColumns(dict(first_rule.repair))
            else:
                df = df.filter(
                    reduce(and_, (rule.valid for rule in other_rules), first_rule.valid)
                )
        return df.select(*columns)

    def judge(self, df: DataFrame) -> DataFrame:
        """Validate every row and add the result in two columns.

        ``reason`` identifies the rule that rejected the row, or is null for accepted rows. Rejected
        rows keep the values they had at rejection. ``repairs`` lists the repair rule violations.
        """
        columns = df.columns
        is_accepted = is_kept()
        df = df.selectExpr(
            "*",
            "CAST(NULL AS string) AS reason",
            "CAST(array() AS array<struct<reason: string, rejected_data: string>>) AS repairs",
        )
        for first_rule, *other_rules in self._steps():
            df = first_rule.prepare(df) if first_rule.prepare else df
            df = (
                _update_where(df, is_accepted, first_rule.normalize)
                if first_rule.normalize
                else df
            )
            if first_rule.repair:
                repairs = F.array_append("repairs", self._hit(F.lit(first_rule.reason)))
                df = df.withColumn("_hit", is_accepted & first_rule.broken)
                df = _update_where(
                    df, F.col("_hit"), {"repairs": repairs, **first_rule.repair}
                )
            else:
                reasons = (rule.reason_if_broken for rule in (first_rule, *other_rules))
                df = df.withColumn("reason", F.coalesce("reason", *reasons))
        return df.select(*columns, "reason", "repairs")

    def diagnose(self, df: DataFrame) -> DataFrame:
        """Add a ``faults`` column with the reason for every rejection rule the row violates."""
        columns = df.columns
        df = df.selectExpr("*", "CAST(array() AS array<string>) AS faults")
        for first_rule, *other_rules in self._steps():
            df = first_rule.prepare(df) if first_rule.prepare else df
            df = df.withColumns(dict(first_rule.normalize)).withColumns(
                dict(first_rule.repair)
            )
            if not first_rule.repair:
                reasons = F.array(
                    *(rule.reason_if_broken for rule in (first_rule, *other_rules))
                )
                df = df.withColumn("faults", F.concat("faults", reasons))
        return df.select(*columns, F.array_compact("faults").alias("faults"))

    def audit(
        self, validated_df: DataFrame, lineage_columns: Sequence[str] = ("row_no",)
    ) -> DataFrame:
        """Return one row per violation: table_name, lineage columns, reason and the row as JSON."""
        table_name = F.lit(self.table_name).alias("table_name")
        is_rejected = F.isnotnull("reason")
        if not any(rule.repair for rule in self.rules):
            return validated_df.filter(is_rejected).select(
                table_name, *lineage_columns, "reason", self._row_json()
            )
        with_rejection = F.array_append("repairs", self._hit(F.col("reason")))
        violations = F.when(is_rejected, with_rejection).otherwise(F.col("repairs"))
        return validated_df.select(table_name, *lineage_columns, F.inline(violations))

    def _steps(self) -> list[list[Rule]]:
        """Group the rules into ordered steps.

        A rejection rule without ``prepare`` or ``normalize`` shares a step with a rejection rule
        that directly precedes it.
        """
        steps: list[list[Rule]] = []
        for rule in self.rules:
            if (
                not steps
                or steps[-1][0].repair
                or rule.repair
                or rule.normalize
                or rule.prepare
            ):
                steps.append([])
            steps[-1].append(rule)
        return steps

    def _hit(self, reason: Column) -> Column:
        return F.struct(reason.alias("reason"), self._row_json())

    def _row_json(self) -> Column:
        row = F.struct(*self.columns)
        return F.to_json(row, {"ignoreNullFields": "false"}).alias("rejected_data")


def is_kept() -> Column:
    """Return a predicate that is true for validated rows that passed every rejection rule."""
    return F.isnull("reason")


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows without the validation result columns."""
    return validated_df.filter(is_kept()).drop("reason", "repairs")


def summarize_hits(audit_df: DataFrame) -> DataFrame:
    """Count violations per table and reason. Rules with no violations are omitted."""
    return audit_df.groupBy("table_name", "reason").agg(F.count("*").alias("hits"))


def _update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
