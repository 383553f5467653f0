"""Tests for the four ETL stages and the refresh that runs, retries and resumes them."""

import logging
import os
import threading
import time
from dataclasses import replace

import pytest
from starcart.concurrency import TimeLimitExceeded, run_with_time_limit
from starcart.operators import star
from starcart.sources import files

STAGES = ["extract", "clean", "transform", "load"]


def get_statuses(outcomes):
    return [(outcome.status, outcome.attempts) for outcome in outcomes]


def test_timed_out_worker_does_not_publish_staged_output(spark, tmp_path):
    resume = threading.Event()
    finished = threading.Event()

    def block_outside_spark():
        try:
            with files.staged(spark, str(tmp_path / "layer")) as staging_dir:
                files.make_folder(spark, staging_dir)
                resume.wait()
        finally:
            finished.set()

    with pytest.raises(TimeLimitExceeded):
        run_with_time_limit(spark, block_outside_spark, seconds=0.2, grace=0.5)
    resume.set()

    assert finished.wait(30) and not (tmp_path / "layer").exists()
