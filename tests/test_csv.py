"""Tests for CSV files and landed CSV text against Python's csv module. All data is synthetic."""

import csv
import io
import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starcart import tables
from starcart.sources import csv_files, landed
from starcart.sources.csv_files import read_csv, read_manifest, replace_csv
from tests.support import (
    MANY_PARTITIONS_CONFIG,
    assert_rows,
    get_final_plan,
    make_df,
    session_settings,
)

EDGE_CASE_FIELDS = [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n\n",
    ' "x", y ',
    '""',
    "\\",
    '\\"',
    "#c",
    "null",
    " ",
    "",
    "é👍",
]
EDGE_CASE_FIELDS += ["a\0b", "\0", "\ufeffa", "\u2028", "\x85"]
TEXT = st.one_of(
    st.sampled_from(EDGE_CASE_FIELDS), st.text(alphabet='ab ,"\\\n\r\t#é', max_size=12)
)
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=15, max_size=40)
# Every example runs Spark jobs, so shrinking a failure would take many minutes.
FEW_EXAMPLES = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
TINY_BLOCKS_CONFIG = {
    **MANY_PARTITIONS_CONFIG,
    "spark.sql.files.maxPartitionBytes": "64",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(params=["whole", "one block", "tiny blocks"])
def reading(request, spark, monkeypatch):
    """Parametrize a test over each CSV read strategy."""
    monkeypatch.setattr(
        csv_files, "_has_file_over", lambda *_: request.param != "whole"
    )
    with session_settings(
        spark, TINY_BLOCKS_CONFIG if request.param == "tiny blocks" else {}
    ):
        yield request.param


def as_csv(rows, line_end="\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def empty_as_null(rows):
    return [[value or None for value in row] for row in rows]


@FEW_EXAMPLES
@given(rows=ROWS)
def test_csv_round_trip_preserves_text(spark, tmp_path, rows):
    rows = rows + [
        (text, text, text)
        for text in [*EDGE_CASE_FIELDS, None, 'long "text",\n' * 3000]
    ]

    actual_df = replace_csv(
        make_df(spark, rows, "a string, b string, c string"), str(tmp_path / "t")
    )

    assert_rows(actual_df, empty_as_null(rows))
    for part_file in (tmp_path / "t").glob("*.csv"):
        assert part_file.read_text("utf-8").startswith("a,b,c\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@FEW_EXAMPLES
@given(rows=ROWS)
def test_whole_file_and_split_reads_match(spark, tmp_path, line_end, rows):
    rows = [
        *rows,
        ("x", "a record over\nseveral blocks\n" * 12, "y"),
        *zip(EDGE_CASE_FIELDS, EDGE_CASE_FIELDS, EDGE_CASE_FIELDS),
    ]
    path = tmp_path / "export.csv"
    path.write_bytes(
        ("\ufeff" + as_csv([("a", "b.b", "c"), (), *rows], line_end)).encode()
    )

    with session_settings(spark, TINY_BLOCKS_CONFIG):
        whole_file_df = read_csv(spark, str(path))
        split_df = read_csv(spark, str(path), max_task_bytes=1)

        assert whole_file_df.columns == split_df.columns == ["a", "b.b", "c"]
        assert_rows(whole_file_df, empty_as_null(rows))
        assert_rows(split_df, empty_as_null(rows))


def test_reads_ragged_rows_from_multiple_files(spark, tmp_path, reading):
    for name, header, line_end in [
        ("one.csv", "a,b", ""),
        ("two.csv", '"a",b\r', "\r"),
    ]:
        (tmp_path / name).write_text(
            "\n" * 70 + f'{header}\n1\n\n1,2,3\n"",007\na,b{line_end}'
        )
    (tmp_path / "blank.csv").write_text("\r\n")

    actual_df = read_csv(spark, str(tmp_path))

    assert_rows(actual_df, [("1", None), ("1", "2"), (None, "007"), ("a", "b")] * 2)
    assert "hashpartitioning" not in get_final_plan(actual_df)


def test_strips_bom_only_at_start_of_file(spark, tmp_path, reading):
    path = tmp_path / "export.csv"
    path.write_bytes("\ufeffa,b\n\ufeff1,2\n".encode())

    assert_rows(read_csv(spark, str(path))["a", "b"], [("\ufeff1", "2")])


def test_splits_lf_terminated_records_after_crlf_header(spark, tmp_path, reading):
    path = tmp_path / "export.csv"
    path.write_bytes(b'a,b\r\n1,2\n3,"x\r\ny"\n5,6\r\n')

    assert_rows(read_csv(spark, str(path)), [("1", "2"), ("3", "x\r\ny"), ("5", "6")])


@pytest.mark.parametrize(
    ("other", "fault"),
    [("b,a\r\n3,4\r\n", "lacks the header"), ('a,b\n3,"4\n5,6', "ends inside")],
)
def test_raises_on_mismatched_header_or_unclosed_quote(
    spark, tmp_path, reading, other, fault
):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text(other)

    with pytest.raises(PySparkException, match=fault):
        read_csv(spark, str(tmp_path)).count()


def test_read_manifest_reports_all_missing_files(spark, tmp_path):
    (tmp_path / "here.csv").write_text("a\n1\n")

    with pytest.raises(FileNotFoundError, match="gone.csv, lost.csv"):
        read_manifest(
            spark, str(tmp_path), {"a": "here.csv", "b": "gone.csv", "c": "lost.csv"}
        )


def test_table_name_strips_file_suffix():
    assert tables.table_name("shop_orders_dataset.csv") == "shop_orders"
    assert tables.table_name("lookup.csv") == "lookup"


@FEW_EXAMPLES
@given(rows=ROWS)
def test_landed_file_columns_are_mapped_by_header(spark, rows):
    rows = [*rows, ("x", 'long "text",\n' * 5000, "")]
    header = ("seller_city", "unknown", "seller_id")
    unescaped_quote_line = '5" disk,,s1'
    text = "\ufeff" + as_csv([header, *rows], "\r\n") + unescaped_quote_line
    schema = "file_path string, file_text string"
    files_df = make_df(spark, [("d/shop_sellers_dataset.csv", text)], schema)

    records_df = landed.read_records(files_df, tables.SELLERS).drop("file_path")

    expected = [
        (seller_id, None, city, None)
        for city, _, seller_id in [*rows, ('5" disk', "", "s1")]
    ]
    assert_rows(records_df, empty_as_null(expected))


def test_reads_and_audits_drops_from_directory(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday" / "category_translation.csv").write_text("a,b\n1,\n")
    (tmp_path / "monday" / "shop_orders_dataset.csv").write_text("order_id\n")
    (tmp_path / "monday" / "shop_sellers_dataset.csv").touch()

    drops_df = landed.read_drops(spark, str(tmp_path))
    audit_df = landed.audit_drops(drops_df)

    assert_rows(
        audit_df.filter("status != 'missing'"),
        [
            ("monday", "category_translation", "loaded", 2, 1, 1),
            ("monday", "shop_orders", "empty", 1, 0, 0),
            ("monday", "shop_sellers", "empty", 0, 0, 0),
        ],
    )
    headers_df = landed.check_headers(drops_df).filter("table_name = 'shop_sellers'")
    assert_rows(
        headers_df["missing_columns", "accepted"],
        [(",".join(tables.SELLERS.columns), False)],
    )
    assert audit_df.count() == 9


@pytest.mark.parametrize("middle", ["", "short", "looks,like,a record", 'says "a,b,c"'])
def test_multiline_record_detection_avoids_shuffle_join(spark, tmp_path, middle):
    rows = [
        (str(n), f"one\n{middle}\ntwo" if n % 5 == 0 else "a, b", "c")
        for n in range(30)
    ]
    (tmp_path / "t.csv").write_text(as_csv([("a", "b", "c"), *rows, ("short",)]))
    broadcast_threshold = "10m" if "," in middle else "-1"

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        actual_df = read_csv(spark, str(tmp_path), max_task_bytes=0)
        plan = get_final_plan(actual_df)

    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert_rows(actual_df, [*rows, ("short", None, None)])
