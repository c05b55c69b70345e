"""Compare the rule violations in the audit trail between two cleaning runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.entities import ENTITIES


def fault_turnover(
    audit_df: DataFrame, earlier_run_ts: datetime, later_run_ts: datetime
) -> DataFrame:
    """Count new, persisting and resolved violations between two runs, per table and reason.

    Runs are identified by ``run_ts``. A violation is identified by its rule and the row's primary
    key, so it still matches when the row moves or its other values change. All unparseable keys
    count as a single key.
    """

    def is_from_run(run_ts: datetime) -> Column:
        return F.col("run_ts") == F.lit(run_ts.isoformat()).cast("timestamp_ntz")

    table_name = F.col("table_name")
    primary_keys = (
        F.when(
            table_name == entity.name,
            F.get_json_object("rejected_data", f"$.{entity.key}"),
        )
        for entity in ENTITIES
    )
    in_earlier_run = is_from_run(earlier_run_ts)
    in_later_run = is_from_run(later_run_ts)
    violations_df = (
        audit_df.filter(in_earlier_run | in_later_run)
        .groupBy("table_name", "reason", F.coalesce(*primary_keys).alias("own_id"))
        .agg(
            F.bool_or(in_earlier_run).alias("earlier"),
            F.bool_or(in_later_run).alias("later"),
        )
    )
    return violations_df.groupBy("table_name", "reason").agg(
        F.expr("count_if(NOT earlier) AS new_faults"),
        F.expr("count_if(earlier AND later) AS lasting_faults"),
        F.expr("count_if(NOT later) AS gone_faults"),
    )
