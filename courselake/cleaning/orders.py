"""Example rule set for an orders table, showing how to use the rules outside the course domain."""

from pyspark.sql import DataFrame, SparkSession

from courselake.operators.rules import (
    RuleSet,
    is_kept,
    reject_blank,
    reject_not_in_set,
    reject_null,
    reject_orphans,
    reject_out_of_range,
)
from courselake.storage.audit import append_audit
from courselake.storage.warehouse import Warehouse

VERDICTS_TABLE = "silver.order_verdicts"


def build_order_rules(orders: DataFrame, customers: DataFrame) -> RuleSet:
    """Build rules for date, priority, price, status and a customer with a non-negative balance."""
    valid_customers = customers.filter(
        "c_acctbal >= 0 AND NOT isnan(c_acctbal)"
    ).select("c_custkey")
    rules = [
        reject_null(["o_orderdate"], "Missing date"),
        reject_blank("o_orderpriority", "Missing priority"),
        reject_out_of_range("o_totalprice", 5_000, 450_000, "Price out of range"),
        reject_not_in_set("o_orderstatus", ["O", "F"], "Invalid status"),
        reject_orphans(
            {"o_custkey": valid_customers}, "Invalid customer", row_id="o_orderkey"
        ),
    ]
    return RuleSet("orders", orders.columns, rules)


def validate_orders(
    warehouse: Warehouse, orders: DataFrame, rules: RuleSet
) -> DataFrame:
    """Write the validation results, audit rejected orders and return o_orderkey, kept and reason."""
    with warehouse.transaction() as transaction:
        transaction.replace(VERDICTS_TABLE, rules.judge(orders))
        violations = rules.audit(transaction.read(VERDICTS_TABLE), ["o_orderkey"])
        append_audit(transaction, violations.withColumnRenamed("o_orderkey", "row_no"))
    validation_results = warehouse.read(VERDICTS_TABLE)
    return validation_results.select("o_orderkey", is_kept().alias("kept"), "reason")


def custom_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders in a scratch warehouse, returning each one's outcome and first failed rule."""
    orders = spark.read.parquet(f"{data_dir}/orders.parquet")
    customers = spark.read.parquet(f"{data_dir}/customer.parquet")
    return validate_orders(
        Warehouse.scratch(spark), orders, build_order_rules(orders, customers)
    )
