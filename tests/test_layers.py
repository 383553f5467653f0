"""Tests for overwriting directories and data layers, and for scratch storage."""

from unittest.mock import Mock

import pytest
from starcart.sources import files
from starcart.sources.layers import read_layer, replace_layer, replace_parquet
from starcart.sources.scratch import materialize, scratch_path
from tests.support import make_df, session_settings


def test_failed_swap_rolls_back_to_original_directory(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "data").write_text("old")

    with pytest.raises(OSError), files.staged(spark, str(tmp_path / "table")):
        pass

    assert (tmp_path / "table" / "data").read_text() == "old"


def test_restore_swaps_table_with_latest_backup(spark, tmp_path):
    table_path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError, match="no earlier copy"):
        files.restore(spark, table_path)
    for row_count in (1, 2, 3):
        replace_parquet(spark.range(row_count), table_path)

    for expected_count in (2, 3):
        files.restore(spark, table_path)
        assert spark.read.parquet(table_path).count() == expected_count


def test_restore_recovers_table_after_interrupted_swap(spark, tmp_path):
    table_path = str(tmp_path / "table")
    replace_parquet(spark.range(4), table_path)
    files.archive(spark, table_path)

    files.restore(spark, table_path)

    assert spark.read.parquet(table_path).count() == 4


def test_replace_layer_reports_row_and_null_counts(spark, tmp_path):
    df = make_df(spark, [("a", None), (None, None), ("", 1)], "`x.y` string, n int")

    audits = replace_layer(
        spark, {"full": df, "empty": df.limit(0)}, str(tmp_path / "layer")
    )

    assert str(audits["full"]) == "3 rows; x.y string (1 null), n int (2 null)"
    assert (audits["empty"].row_count, audits["empty"].total_nulls) == (0, 0)


def test_read_layer_allows_empty_layer_but_raises_on_missing_table_or_layer(
    spark, tmp_path
):
    assert read_layer(spark, str(tmp_path)) == {}
    with pytest.raises(FileNotFoundError, match="lacks orders"):
        read_layer(spark, str(tmp_path), ["orders"])
    with pytest.raises(FileNotFoundError, match="no layer"):
        read_layer(spark, str(tmp_path / "absent"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    input_files = materialize(spark.range(3)).inputFiles()

    assert input_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in input_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "table")


@pytest.mark.parametrize("configured", [None, "snappy"])
def test_layer_uses_zstd_unless_codec_is_configured(spark, tmp_path, configured):
    settings = {"spark.sql.parquet.compression.codec": configured} if configured else {}

    with session_settings(spark, settings):
        replace_layer(spark, {"table": spark.range(3)}, str(tmp_path / "layer"))

    part_files = (tmp_path / "layer" / "table").glob("*.parquet")
    assert {part_file.suffixes[-2] for part_file in part_files} == {
        f".{configured or 'zstd'}"
    }
