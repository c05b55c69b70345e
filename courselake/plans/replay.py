"""Recover rejected facts from the audit trail once late-arriving dimensions are available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.rulebook import ORPHAN_REASON
from courselake.cleaning.tables import Silver
from courselake.entities import Entity
from courselake.operators.dedup import keep_first


def recover_orphans(
    audit_df: DataFrame, entity: Entity, parent_tables: Silver
) -> DataFrame:
    """Revalidate facts rejected for a foreign key violation and return those that now pass.

    Rows are rebuilt from the audit JSON alone. If several runs rejected a fact, the latest is used.
    """
    orphans = audit_df.filter(
        (F.col("table_name") == entity.name) & (F.col("reason") == ORPHAN_REASON)
    )
    parsed_df = orphans.withColumn("row", F.from_json("rejected_data", entity.schema))
    facts = parsed_df.select("id", "row_no", "row.*")
    latest_facts = keep_first(facts, [entity.key], [F.desc("id")])
    return (
        parent_tables.rules(entity, probe=facts)
        .clean(latest_facts)
        .select(*entity.columns)
    )
