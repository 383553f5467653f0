"""Streaming alerts for stalled orders and bad reviews.

Late-arriving rows must never be dropped, so neither job uses a watermark.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starcart import tables
from starcart.operators.cleaning import clean
from starcart.operators.joins import lookup_join
from starcart.shop import ANSWERED_AT, PURCHASED_AT, is_low_score
from starcart.sources import files
from starcart.sources.keyed_table import IS_DELETED, KeyedTable
from starcart.streaming.period_log import (
    BATCH_NO,
    PERIOD,
    period_index,
    collect_periods,
)
from starcart.streaming.sinks import Sink

_RESOLVING_STATUSES = ("shipped", "delivered", "canceled", "unavailable")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = timedelta(microseconds=1)
_BEFORE_ALL_TIME = datetime.min - datetime(1970, 1, 1)


def open_stalled_order_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``alert_on_stalled_orders``.

    Further updates can only move an order's start and resolution earlier, and the event-time clock
    later. The row with the earliest timestamps therefore takes precedence, and an alert wins ties.
    """
    version_exprs = [
        f"{_EPOCH} - started_at",
        f"{_EPOCH} - resolved_at",
        f"NOT {IS_DELETED}",
    ]
    return KeyedTable(spark, folder, keys=["order_id"], version=version_exprs)


def _aggregate_order_states(updates: DataFrame) -> DataFrame:
    """Aggregate updates per order, per order and ``ended_at``, and globally for the ``clock``.

    The per-order row holds the start, first end and last end. Each aggregate is small, so a batch
    touches only its own orders, and a hot key's updates are pre-aggregated before the shuffle.
    """
    event_time = col("changed_at")
    status = col("order_status")
    is_end = col(IS_DELETED) | status.isin(*_RESOLVING_STATUSES)
    end = when(is_end, event_time)
    start = when(~is_end & (status == "processing"), event_time)

    def build_key(order_id: Column, ended_at: Column) -> Column:
        return struct(order_id.alias("order_id"), ended_at.alias("ended_at"))

    null = lit(None)
    order_id = when(coalesce(start, end).isNotNull(), col("order_id"))
    clock_key = build_key(null, null)
    order_key = build_key(order_id, null)
    end_key = build_key(order_id, end)
    grouping_keys = array_distinct(array(clock_key, order_key, end_key))
    return (
        updates.filter(isnotnull("order_id"))
        .select(
            inline(grouping_keys), start.alias("start"), end.alias("end"), event_time
        )
        .groupBy("order_id", "ended_at")
        .agg(
            F.min("start").alias("started_at"),
            F.min("end").alias("first_end"),
            F.max("end").alias("last_end"),
            F.max(event_time - expr(_EPOCH)).alias("clock"),
        )
    )


@dataclass(frozen=True)
class _StalledOrderDetector:
    """Updates the alert table from each micro-batch of ``_aggregate_order_states`` changes."""

    spark: SparkSession
    sink: Sink
    patience: timedelta

    def __call__(self, states: DataFrame, batch_no: int) -> None:
        prev_clock, clock = self._clock_readings(states, batch_no)
        start_since_epoch = col("started_at") - expr(_EPOCH)
        elapsed = coalesce(
            col("resolved_at") - col("started_at"), lit(clock) - start_since_epoch
        )
        resolutions = self._resolutions(states, batch_no)
        alert_states = resolutions.withColumn(IS_DELETED, elapsed <= self.patience)

        # Log unresolved orders that have not timed out by start day, so later batches can alert.
        not_yet_due = alert_states.filter(col(IS_DELETED) & isnull("resolved_at"))
        pending = not_yet_due.select(
            "order_id", "started_at", period_index("started_at")
        )
        pending_log = self.sink.log("waiting", pending)
        pending_log.add(pending, batch_no)
        prev_cutoff = prev_clock - self.patience
        cutoff = clock - self.patience
        overdue = (
            pending_log.read_between(prev_cutoff.days, cutoff.days)
            .filter((start_since_epoch >= prev_cutoff) & (start_since_epoch < cutoff))
            .select("order_id", "started_at", lit(False).alias(IS_DELETED))
        )
        changes = alert_states.unionByName(overdue, allowMissingColumns=True)
        open_stalled_order_table(self.spark, self.sink.table_dir).merge(changes)

    def _clock_readings(
        self, states: DataFrame, batch_no: int
    ) -> tuple[timedelta, timedelta]:
        """Return the clock before and after a batch, persisting the latter as a marker file name."""
        clock_dir = files.join(self.sink.checkpoint_dir, "clock")
        prev_markers = files.list_entries(
            self.spark, files.join(clock_dir, str(batch_no - 1))
        )
        prev_clock = (
            int(prev_markers[0].name) * _MICROSECOND
            if prev_markers
            else _BEFORE_ALL_TIME
        )
        clock = states.agg(greatest(F.max("clock"), lit(prev_clock))).first()[0]
        files.touch(
            self.spark, files.join(clock_dir, str(batch_no), str(clock // _MICROSECOND))
        )
        return prev_clock, clock

    def _resolutions(self, states: DataFrame, batch_no: int) -> DataFrame:
        """Return ``started_at`` and ``resolved_at`` for the started orders updated in a batch."""
        end_events = states["order_id", "ended_at", period_index("ended_at")].dropna()
        end_log = self.sink.log("ends", end_events)
        end_log.add(end_events, batch_no)

        # Only orders with end events on both sides of their start time need a log lookup.
        started = states.filter("order_id IS NOT NULL AND started_at IS NOT NULL")
        ambiguous = started.filter("first_end < started_at AND started_at <= last_end")
        periods = explode(
            sequence(period_index("started_at"), period_index("last_end"))
        ).alias(PERIOD)
        next_ends = (
            lookup_join(
                end_log.read(collect_periods(ambiguous.select(periods))),
                ambiguous.drop("ended_at"),
                "order_id",
            )
            .filter("ended_at >= started_at")
            .groupBy("order_id")
            .agg(F.min("ended_at").alias("next_end"))
        )
        resolved_at = "IF(first_end >= started_at, first_end, next_end) AS resolved_at"
        joined = started.join(next_ends, "order_id", "left")
        return joined.selectExpr("order_id", "started_at", resolved_at)


def alert_on_stalled_orders(
    updates: DataFrame, sink: Sink, patience: timedelta = timedelta(hours=72)
) -> list[StreamingQuery]:
    """Maintain a table of orders that were, or still are, in processing longer than ``patience``.

    An order starts at its earliest update to ``processing``, and is resolved by the first later
    update that ships, delivers, cancels or deletes it. The event-time clock is the maximum
    ``changed_at`` across the feed, so an alert fires even if the order gets no further updates.

    A late update may correct or retract an alert, which Spark's event-time timers cannot do. Each
    batch evaluates the orders it updates, plus those that time out as it advances the clock.
    """
    detector = _StalledOrderDetector(updates.sparkSession, sink, patience)
    return [sink.for_each_batch(_aggregate_order_states(updates), detector)]


def bad_review_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that ``alert_on_bad_reviews`` appends to."""
    return spark.read.parquet(folder).drop(BATCH_NO)


def alert_on_bad_reviews(
    raw_orders: DataFrame, raw_reviews: DataFrame, sink: Sink, within_days: int = 60
) -> list[StreamingQuery]:
    """Append an alert for each low review score given within ``within_days`` of the purchase.

    Either side may arrive first. Both are projected to the alert columns, deduplicated and logged
    in periods of ``within_days``. Each batch joins its new rows to the two periods of the other
    side that can match. This is a regular batch join, so Spark can split a skewed order ID.
    """
    orders = (
        clean(raw_orders, tables.ORDERS)
        .filter(isnotnull(PURCHASED_AT))
        .select(
            "order_id",
            "customer_id",
            PURCHASED_AT,
            period_index(PURCHASED_AT, within_days),
        )
    )
    bad_reviews = (
        clean(raw_reviews, tables.REVIEWS)
        .filter(is_low_score() & isnotnull(ANSWERED_AT))
        .select(
            "order_id",
            "review_id",
            "review_score",
            ANSWERED_AT,
            period_index(ANSWERED_AT, within_days),
        )
    )
    order_log = sink.log("orders", orders)
    review_log = sink.log("complaints", bad_reviews)
    delay = col(ANSWERED_AT) - col(PURCHASED_AT)

    def join_reviews(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        joined = orders_df.drop(PERIOD, BATCH_NO).join(
            reviews_df.drop(PERIOD, BATCH_NO), "order_id"
        )
        return joined.filter(
            delay.between(lit(timedelta(0)), lit(timedelta(days=within_days)))
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        order_periods = order_log.add(
            batch_df.dropna(subset=PURCHASED_AT)[orders.columns], batch_no
        )
        review_periods = review_log.add(
            batch_df.dropna(subset=ANSWERED_AT)[bad_reviews.columns], batch_no
        )
        candidate_orders = order_log.read(
            [*review_periods, *[period - 1 for period in review_periods]]
        )
        candidate_reviews = review_log.read(
            [*order_periods, *[period + 1 for period in order_periods]]
        )
        is_new = col(BATCH_NO) == batch_no
        new_orders = order_log.read(order_periods).filter(is_new)
        new_reviews = review_log.read(review_periods).filter(is_new)
        alerts = join_reviews(new_orders, candidate_reviews).union(
            join_reviews(candidate_orders.filter(~is_new), new_reviews)
        )
        sink.append_once(alerts, batch_no)

    return [
        sink.for_each_batch(
            orders.unionByName(bad_reviews, allowMissingColumns=True), process_batch
        )
    ]
