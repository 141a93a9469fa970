"""Scans of the stored tables with their declared schemas.

Every scan conforms the stored columns to the declared type: values that
cannot be read as that type become null instead of failing the job, and
declared columns the file lacks appear as nulls. Only the columns a caller
later selects are read from Parquet, because the conform step is a plain
projection that Catalyst prunes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform_column(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """Column ``name`` of ``df`` as ``dtype``; unreadable values become null."""
    fields = {f.name.lower(): f for f in df.schema.fields}
    field = fields.get(name.lower())
    if field is None:
        return F.lit(None).cast(dtype).alias(name)
    col = F.col(f"`{field.name}`")
    if field.dataType == dtype:
        return col.alias(name)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType):
        # An instant read with a zone: keep the wall-clock time of the session zone.
        return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(name)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return col.cast(dtype).alias(name)
    return col.try_cast(dtype).alias(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types."""
    return df.select([conform_column(df, f.name, f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    schema = schema or schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station row and column, as stored, with the declared types."""
    return read_table(spark, data_dir, "stations")


def session_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row, repeats included; unreadable start times become null."""
    return read_table(spark, data_dir, "charging_sessions")


def request_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


def road_leg_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_legs")


def prediction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_predictions")


def boundary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_boundaries")


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id.

    Rows sharing a session_id are redelivered copies of one metered charge,
    so any one of them stands for all. Reloaded copies under new ids stay.
    """
    return sessions.dropDuplicates(["session_id"])
