"""Consistency audits for values that parse correctly but contradict each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, to_date, when

from starcart import tables
from starcart.functions.casts import to_cents
from starcart.shop import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    Shop,
)


def _timeline_violations() -> dict[str, Column]:
    """Map each violation to its predicate. Comparisons with a null timestamp are not violations."""
    has_delivered_status = col("order_status").eqNullSafe("delivered")
    return {
        "no_purchase_time": col(PURCHASED_AT).isNull(),
        "approved_before_purchase": col(APPROVED_AT) < col(PURCHASED_AT),
        "handover_before_approval": col(SHIPPED_AT) < col(APPROVED_AT),
        "delivery_before_handover": col(DELIVERED_AT) < col(SHIPPED_AT),
        "estimate_before_purchase": to_date(ESTIMATED_DELIVERY) < to_date(PURCHASED_AT),
        "delivered_without_time": has_delivered_status & col(DELIVERED_AT).isNull(),
        "time_without_delivered": ~has_delivered_status & col(DELIVERED_AT).isNotNull(),
    }


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose timestamps are out of sequence or inconsistent with their status.

    Each row of an order is checked independently; ``row_count`` is the number with the violation.
    """
    violations = array(
        *[when(cond, name) for name, cond in _timeline_violations().items()]
    )
    return (
        Shop(spark, data_dir)
        .cleaned(tables.ORDERS)
        .select("order_id", explode(violations).alias("fault"))
        .filter(col("fault").isNotNull())
        .groupBy("order_id", "fault")
        .agg(count("*").alias("row_count"))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item and freight total against its payments, to the cent."""
    shop = Shop(spark, data_dir)
    due = shop.lines().select(
        "order_id", (to_cents("price") + to_cents("freight_value")).alias("due")
    )
    paid = shop.payments().select("order_id", to_cents("payment_value").alias("paid"))
    difference = col("paid_cents") - col("due_cents")
    outcome = (
        when(col("due_cents").isNull(), "no_lines")
        .when(col("paid_cents").isNull(), "no_payments")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        due.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.sum("due").alias("due_cents"), F.sum("paid").alias("paid_cents"))
        .withColumns({"difference_cents": difference, "outcome": outcome})
    )
