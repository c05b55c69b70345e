"""Build silver tables from raw data: cast columns, keep the first row per key and apply the rules.

Deduplication runs before validation and is not audited, so an invalid first row takes precedence
over a valid later duplicate. Foreign keys are validated against the cleaned parent tables, so
rejecting a student cascades to that student's fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from courselake.cleaning.rulebook import build_entity_rules
from courselake.entities import (
    ASSESSMENT,
    COURSES,
    DIMENSIONS,
    ENROLLMENT,
    ENTITIES,
    FACTS,
    PAYMENTS,
    STUDENTS,
    Entity,
)
from courselake.operators.coercion import coerce_types
from courselake.operators.dedup import keep_first
from courselake.operators.frames import map_concurrently, require_columns, union_by_name
from courselake.operators.rules import RuleSet, kept
from courselake.sources.exports import read_export
from courselake.storage.scratch import materialize
from courselake.storage.warehouse import Snapshot


class Silver:
    """The five silver tables, each loaded lazily via ``load`` on first access.

    ``for_student_join`` returns a fact table for callers that join to students after aggregating.
    It may still contain rows with an orphaned student_id, which that join then removes.
    """

    def __init__(
        self,
        load: Callable[[Entity], DataFrame],
        for_student_join: Callable[[Entity], DataFrame] | None = None,
    ) -> None:
        self.table = cache(load)
        self.for_student_join = for_student_join or self.table
        self.keys = cache(lambda entity: self.table(entity).select(entity.key))

    @classmethod
    def of(cls, tables: Mapping[Entity, DataFrame]) -> Silver:
        return cls(tables.__getitem__)

    @classmethod
    def stored(cls, snapshot: Snapshot) -> Silver:
        """Read the silver layer from a warehouse snapshot."""
        return cls(
            lambda entity: snapshot.read(entity.silver_table).select(*entity.columns)
        )

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> Silver:
        """Return these tables with ``transform`` applied to each, for example to materialize them."""
        return Silver(lambda entity: transform(self.table(entity)))

    def rules(self, entity: Entity, probe: DataFrame | None = None) -> RuleSet:
        """Build an entity's rule set, validating its foreign keys against these tables."""
        parent_keys = {parent.key: self.keys(parent) for parent in entity.parents}
        return build_entity_rules(entity, parent_keys, probe)

    @property
    def students(self) -> DataFrame:
        return self.table(STUDENTS)

    @property
    def courses(self) -> DataFrame:
        return self.table(COURSES)

    @property
    def enrollment(self) -> DataFrame:
        return self.table(ENROLLMENT)

    @property
    def assessment(self) -> DataFrame:
        return self.table(ASSESSMENT)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)


class CleaningRun:
    """A single cleaning run over raw tables, exposed as lazy DataFrames.

    Foreign keys are validated against ``parents``, which defaults to this run's students and courses.
    """

    def __init__(
        self, load_raw: Callable[[Entity], DataFrame], parents: Silver | None = None
    ) -> None:
        self.typed = cache(lambda entity: typed(load_raw(entity), entity))
        self.silver = Silver(
            self._clean, None if parents else self._clean_but_for_students
        )
        parents = parents or self.silver
        self.rules = cache(
            lambda entity: parents.rules(entity, probe=self.typed(entity))
        )

    @classmethod
    def of(
        cls, raw_tables: Mapping[Entity, DataFrame], parents: Silver | None = None
    ) -> CleaningRun:
        return cls(raw_tables.__getitem__, parents)

    @classmethod
    def of_exports(cls, spark: SparkSession, data_dir: str) -> CleaningRun:
        return cls(partial(read_export, spark, data_dir))

    def first_rows(self, entity: Entity) -> DataFrame:
        """Deduplicate the typed rows by primary key, keeping the first in source order."""
        return keep_first(self.typed(entity), [entity.key], ["row_no"])

    def verdicts(self, entity: Entity) -> DataFrame:
        """Return the deduplicated rows with their validation results; see :meth:`RuleSet.judge`."""
        return self.rules(entity).judge(self.first_rows(entity))

    def audit(self, *entities: Entity) -> DataFrame:
        """Return the rule violations for the given tables, or for all five by default."""
        return union_by_name(
            self.rules(entity).audit(self.verdicts(entity))
            for entity in entities or ENTITIES
        )

    def _clean(self, entity: Entity) -> DataFrame:
        return (
            self.rules(entity)
            .clean(self.first_rows(entity))
            .selectExpr(*entity.columns)
        )

    def _clean_but_for_students(self, fact: Entity) -> DataFrame:
        rules = build_entity_rules(
            fact, {COURSES.key: self.silver.keys(COURSES)}, self.typed(fact)
        )
        return rules.clean(self.first_rows(fact)).selectExpr(*fact.columns)


def compute_rule_hits(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute the rule violations for all five tables in a single pass over each.

    Student and course validation results are materialized, then reused for both their audit rows
    and the foreign key checks.
    """
    dim_run = CleaningRun.of(raw_tables)
    spark = raw_tables[STUDENTS].sparkSession
    materialized = map_concurrently(
        spark, materialize, [dim_run.verdicts(dim) for dim in DIMENSIONS]
    )
    dim_results = dict(zip(DIMENSIONS, materialized))
    fact_violations = CleaningRun.of(
        raw_tables, Silver.of(dim_results).through(kept)
    ).audit(*FACTS)
    return union_by_name(
        [
            *(dim_run.rules(dim).audit(dim_results[dim]) for dim in DIMENSIONS),
            fact_violations,
        ]
    )


def typed(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's string columns to their declared types; other columns pass through."""
    require_columns(raw_df, entity.columns, entity.name)
    return coerce_types(raw_df, entity.types)


def cast_enrollment_updates(updates: DataFrame) -> DataFrame:
    """Cast updates to the types expected by the enrollment rules, using update_id as row_no."""
    return typed(updates, ENROLLMENT).selectExpr("*", "update_id AS row_no")


def clean_exports(spark: SparkSession, data_dir: str, reread: bool = False) -> Silver:
    """Build silver tables on the fly from a directory of raw exports.

    Set ``reread`` for jobs that scan a table more than once. Each table the job uses is then
    cleaned once and materialized in scratch storage.
    """
    silver = CleaningRun.of_exports(spark, data_dir).silver
    return silver.through(materialize) if reread else silver
