"""End-to-end CLI tests, from source files to reports."""

from pathlib import Path

import pytest

from starcart.catalog import JOBS, STREAMS
from starcart.cli import main
from starcart.plans.backfill import summarise_partitions
from starcart.shop import Shop
from tests.support import assert_rows, write_source_files


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_extract_supports_custom_file_names(spark, tmp_path, caplog):
    source_dir = tmp_path / "source"
    raw_dir = tmp_path / "raw"
    write_source_files(source_dir, {"shop_sellers": [{"seller_id": "007"}]})
    for path in list(source_dir.iterdir()):
        path.rename(
            source_dir
            / path.name.replace("shop_", "acme_").replace("category_", "own_")
        )
    options = [
        "--file-prefix",
        "acme_",
        "--file",
        "category_translation=own_translation.csv",
    ]

    assert run("extract", source_dir, raw_dir, *options) == 0
    assert run("extract", source_dir, raw_dir, "--file", "vendors=vendors.csv") == 1

    assert_rows(Shop(spark, str(raw_dir)).sellers().select("seller_id"), [("007",)])
    assert "no table vendors" in caplog.text


def test_run_applies_job_settings_and_writes_output(
    spark, odd_export, tmp_path, caplog
):
    job_args = [
        "run",
        "top_products_per_category",
        odd_export,
        "--out",
        tmp_path / "top",
    ]

    assert run(*job_args, "--set", "top=1") == 0
    assert run(*job_args, "--set", "limit=1") == 1

    assert_rows(
        spark.read.parquet(str(tmp_path / "top")).select("position").distinct(), [(1,)]
    )
    assert "its settings are: top" in caplog.text


def test_audit_jobs_read_landed_files_from_drops_directory(spark, tmp_path, caplog):
    assert run("run", "header_check", tmp_path) == 1
    (tmp_path / "drops" / "monday").mkdir(parents=True)
    (tmp_path / "drops" / "monday" / "shop_sellers_dataset.csv").write_text(
        "seller_id\n007\n"
    )

    options = ["--set", "table=shop_sellers", "--out", tmp_path / "sellers"]
    assert run("run", "csv_scan", tmp_path, *options) == 0

    assert "has no table landed_files" in caplog.text
    assert_rows(
        spark.read.parquet(str(tmp_path / "sellers")).select("seller_id"), [("007",)]
    )


def test_backfill_reloads_specified_month(spark, odd_export, tmp_path):
    assert run("backfill", odd_export, tmp_path / "t") == 0
    assert (
        run(
            "backfill", odd_export, tmp_path / "t", "--month", "unknown", "--load-no", 2
        )
        == 0
    )

    reloaded_df = summarise_partitions(spark, str(tmp_path / "t")).filter("load_no = 2")
    assert_rows(reloaded_df.select("purchase_month"), [("unknown",)])


def test_jobs_command_lists_all_jobs(capsys):
    assert run("jobs") == 0

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_jobs_command_shows_job_settings(capsys):
    assert run("jobs", "seller_rolling_revenue") == 0

    assert "--set days=30" in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")

    assert [name for name in [*JOBS, *STREAMS] if f"| `{name}` |" not in job_docs] == []
