"""Streaming state that never expires, partitioned by period so a batch reads only what it needs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, floor, lit, to_date, unix_date
from pyspark.sql.types import StructType

from starcart.operators.joins import filter_by_keys, literal_rows
from starcart.sources import files

PERIOD = "period"
BATCH_NO = "batch_no"


def period_index(timestamp: Column | str, days: int = 1) -> Column:
    """Return a timestamp's period index, counting periods of ``days`` days from the epoch."""
    return floor(unix_date(to_date(timestamp)) / days).alias(PERIOD)


@dataclass(frozen=True)
class PeriodLog:
    """Deduplicated narrow rows, partitioned by ``period`` and tagged with their first ``batch_no``.

    A late or duplicate row touches only its own partition, however old. No watermark is needed,
    and the work per batch does not grow with the stream's history.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the partitions for the given periods."""
        schema = f"{self.schema.toNullable().toDDL()}, {BATCH_NO} bigint"
        paths = [
            files.join(self.folder, f"{PERIOD}={period}") for period in set(periods)
        ]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return literal_rows(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def read_between(self, start: int, end: int) -> DataFrame:
        """Read the stored periods from ``start`` to ``end`` inclusive, however wide the range."""
        stored_periods = [
            int(name.split("=")[1])
            for name in files.list_subfolders(self.spark, self.folder)
        ]
        return self.read(period for period in stored_periods if start <= period <= end)

    def add(self, df: DataFrame, batch_no: int) -> list[int]:
        """Append the rows that are not yet logged, and return all periods present in ``df``.

        Duplicates are combined before the shuffle. A replayed batch appends only missing rows.
        """
        periods = collect_periods(df)
        if periods:
            new_df = filter_by_keys(
                df.distinct(), self.read(periods), df.columns, keep=False
            )
            tagged_df = new_df.withColumn(BATCH_NO, lit(batch_no).cast("bigint"))
            tagged_df.hint("rebalance", PERIOD).write.parquet(
                self.folder, "append", PERIOD
            )
        return periods


def collect_periods(df: DataFrame) -> list[int]:
    """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
    return df.agg(collect_set(PERIOD)).first()[0]
