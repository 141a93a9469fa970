"""Writing tables as new snapshots and reading them back.

A job never overwrites the folder it reads: each run writes a fresh folder
(see ``chargegrid.session.run_dir``) and readers pick the snapshot they want.
Writing also cuts the lineage of long plans, so a lost executor recomputes
from the written table rather than from the raw inputs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as ``folder/name`` (which must not exist) and return the path."""
    return write_table(df, os.path.join(folder, name))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there yet; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
