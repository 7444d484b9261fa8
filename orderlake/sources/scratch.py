"""Scratch storage in the cluster's shared checkpoint folder, kept until the application exits."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import is_local
from orderlake.sources.files import ManagedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder accessible to all executors and return its path."""
    folder = ManagedFolder(spark, _get_shared_root(spark), f"orderlake-{label}")
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    return write_down(
        rows,
        f"{create_scratch_folder(rows.sparkSession, 'step')}/rows",
        rows.sparkSession,
    )


def write_down(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write ``rows`` to a new folder private to this job and read them back with ``spark``."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()
