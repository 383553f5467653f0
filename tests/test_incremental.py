"""Tests for merging order changes into keyed tables and backfilling monthly partitions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starcart import tables
from starcart.operators import star
from starcart.plans import backfill
from starcart.sources.keyed_table import KeyedTable
from tests.support import assert_rows, make_df

CHANGE_SCHEMA = "key string, value string, at int, is_deleted boolean"


def test_merge_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], ["at"], max_folders=2)
    base_rows = [("kept", "x")] * 2 + [
        ("changed", "x"),
        ("changed", "y"),
        ("gone", "x"),
        (None, "x"),
    ]
    table.create(make_df(spark, base_rows, "key string, value string"))
    batches = [
        [
            ("changed", "new", 5, False),
            ("gone", None, 5, True),
            ("back", None, 1, True),
        ],
        [(None, "new", 1, False)],
        [("back", "new", 2, False), ("back", "old", 0, False)],
        [("changed", "late", 4, False), ("gone", "late", 4, False)],
    ]

    for batch in [*batches, batches[1]]:
        table.merge(make_df(spark, batch, CHANGE_SCHEMA))

    expected = [
        ("kept", "x"),
        ("kept", "x"),
        ("changed", "new"),
        ("back", "new"),
        (None, "new"),
    ]
    assert_rows(table.read().drop("at"), expected)
    assert len(list((tmp_path / "t" / "changes").glob("0*"))) <= 4


def test_small_merges_do_not_rewrite_base_and_compaction_keeps_tombstones(
    spark, tmp_path
):
    def make_range_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "string(id) AS key", "md5(string(id)) AS value"
        )

    def list_compacted_base_dirs() -> list:
        return sorted((tmp_path / "t" / "changes").glob("0000000000-*"))

    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], ["at"], max_folders=2)
    table.create(make_range_df(0, 20_000).union(make_range_df(9, 10)))
    for key in "12345":
        table.merge(make_df(spark, [(key, None, 5, True)], CHANGE_SCHEMA))
    assert (
        not list_compacted_base_dirs()
        and (tmp_path / "t" / "changes" / "0000000001-0000000005").exists()
    )

    table.merge(make_range_df(10_000, 30_000).selectExpr("*", "1 AS at"))
    table.compact()
    [base_dir] = list_compacted_base_dirs()
    for key, version in [("1", 4), ("2", 6), ("10000", 0)]:
        table.merge(make_df(spark, [(key, "late", version, False)], CHANGE_SCHEMA))

    assert (
        list_compacted_base_dirs() == [base_dir]
        and table.read().count() == 30_000 + 1 - 4
    )
    assert_rows(table.read().filter("value = 'late'"), [("2", "late", 6)])


def test_merge_without_version_columns_is_last_write_wins(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"])
    table.merge(
        make_df(spark, [("a", "old", 9, False), ("b", "old", 9, False)], CHANGE_SCHEMA)
    )
    table.merge(
        make_df(spark, [("a", "new", 1, False), ("b", None, 1, True)], CHANGE_SCHEMA)
    )
    pre_compaction_df = table.read()

    table.compact()

    assert_rows(pre_compaction_df, [("a", "new", 1)])
    assert_rows(table.read(), [("a", "new", 1)])


def test_merge_is_incremental_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"])
    table.create(spark.range(3))
    base_files = sorted((tmp_path / "t" / "base").iterdir())

    table.merge(spark.range(3, 4))
    with pytest.raises(PySparkException, match="made-up fault"):
        table.merge(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made-up fault')) AS id"
            )
        )

    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert sorted((tmp_path / "t" / "base").iterdir()) == base_files


def test_reload_months_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_orders_df(*months):
        rows = [("o", month and datetime(2023, month, 28, 23), 1) for month in months]
        schema = (
            "order_id string, order_purchase_timestamp timestamp_ntz, is_delivered int"
        )
        return make_df(spark, rows, schema)

    table_path = tmp_path / "orders"
    backfill.write_by_month(make_orders_df(1, 2, 3, None), str(table_path))
    january_mtimes = {
        path: path.stat().st_mtime_ns
        for path in table_path.glob("purchase_month=2023-01/*")
    }

    for _ in range(2):
        months = ["2023-02", "2023-03", "2023-04"]
        backfill.reload_months(
            make_orders_df(1, 1, 2, 2, 4), str(table_path), months, 2
        )

    assert_rows(
        backfill.summarise_partitions(spark, str(table_path)),
        [
            ("2023-01", 1, 1, 1),
            ("2023-02", 2, 2, 2),
            ("2023-04", 2, 1, 1),
            ("unknown", 1, 1, 1),
        ],
    )
    assert january_mtimes == {path: path.stat().st_mtime_ns for path in january_mtimes}
    assert (
        sum(pq.read_metadata(path).num_rows for path in table_path.rglob("*.parquet"))
        == 5
    )
    with pytest.raises(ValueError, match="not a month"):
        backfill.reload_months(make_orders_df(), str(table_path), ["../elsewhere"], 3)
