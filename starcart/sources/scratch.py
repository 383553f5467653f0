"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starcart.session import is_local
from starcart.sources import files

log = logging.getLogger(__name__)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for output with no explicit location."""
    path = files.join(
        _get_checkpoint_dir(spark), f"starcart-{files.unique_name()}", label
    )
    log.info("no location was given for %s, so it goes to %s", label, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that lasts until the application ends.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast in a join only if it is actually small.
    """
    spark = rows.sparkSession
    temp_dir = files.create_session_folder(
        spark, _get_checkpoint_dir(spark), "starcart-rows"
    )
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named aggregates, computed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    materialized_df, metrics = materialize_observed(rows, count=count("*"))
    return materialized_df, metrics["count"]
