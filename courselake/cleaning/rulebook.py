"""The 23 cleaning rules, in evaluation order for each table.

Reason strings are stored in the audit trail and read by other jobs, so they must not change.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from courselake.entities import (
    ASSESSMENT,
    COURSES,
    ENROLLMENT,
    PAYMENTS,
    STUDENT_COURSE_KEYS,
    STUDENTS,
    Entity,
)
from courselake.operators.rules import (
    Rule,
    RuleSet,
    normalize_enum,
    reject_blank,
    reject_not_in_set,
    reject_null,
    reject_orphans,
    reject_out_of_range,
    repair_lower_case,
    repair_title_case,
    repair_whitespace,
)
from courselake.session import once_per_jvm

# Allowed enrollment statuses and payment methods.
STATUSES = ("active", "completed", "dropped")
PAYMENT_METHODS = (
    "Credit Card",
    "Debit Card",
    "Upi",
    "Netbanking",
    "Paypal",
    "Cash",
    "Bank Transfer",
)
ORPHAN_REASON = "Invalid FK student_id/course_id"


def build_entity_rules(
    entity: Entity, parent_keys: Mapping[str, DataFrame], probe: DataFrame | None = None
) -> RuleSet:
    """Build a table's rule set: id checks, then value checks, then foreign key checks for facts."""
    rules = [*_build_id_rules(entity), *value_rules(entity)]
    if entity.parents:
        rules.append(
            reject_orphans(parent_keys, ORPHAN_REASON, row_id="row_no", probe=probe)
        )
    return RuleSet(entity.name, entity.columns, rules)


@once_per_jvm
def _build_id_rules(entity: Entity) -> tuple[Rule, ...]:
    primary_key_rule = reject_null([entity.key], f"Non-numeric {entity.key}")
    if not entity.parents:
        return (primary_key_rule,)
    return primary_key_rule, reject_null(
        STUDENT_COURSE_KEYS, "Non-numeric student_id/course_id"
    )


@once_per_jvm
def value_rules(entity: Entity) -> tuple[Rule, ...]:
    """Return the rules for a table's column values, which do not depend on other tables."""
    if entity is STUDENTS:
        return (
            reject_blank("city", "Missing city"),
            repair_whitespace("email", "Whitespace in email"),
            repair_title_case("name", "Invalid casing in name"),
        )
    if entity is COURSES:
        return (
            reject_null(["price"], "Non-numeric price"),
            repair_lower_case("category", "Invalid casing in category"),
            reject_out_of_range("price", 50, 500, "Price out of range [50,500]"),
        )
    if entity is ENROLLMENT:
        return (reject_not_in_set("status", STATUSES, "Invalid status enum"),)
    if entity is ASSESSMENT:
        return (
            reject_null(["score"], "Non-numeric score"),
            reject_out_of_range("score", 0, 100, "Score out of range [0,100]"),
        )
    if entity is PAYMENTS:
        return (
            reject_null(["amount"], "Non-numeric amount"),
            reject_out_of_range("amount", 50, 500, "Amount out of range [50,500]"),
            normalize_enum("method", PAYMENT_METHODS, "Invalid method enum"),
        )
    raise LookupError(f"No rules are declared for {entity.name}")
