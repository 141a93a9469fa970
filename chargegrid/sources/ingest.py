"""Loading raw station and session rows into the stored tables.

Ingest jobs read with a declared schema, quarantine rows that cannot be
keyed (with a reason), and write new snapshots or append to a table. Every
job is idempotent on its input: rerunning it adds nothing that is already
there, because new rows are anti-joined against the target on their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid import schemas
from chargegrid.session import shared_root
from chargegrid.sources.snapshots import read_if_written, read_snapshot, write_snapshot
from chargegrid.sources.tables import conform

# Raw column aliases accepted for station files (case-blind).
STATION_ALIASES = {"id": "station_id", "total_energy_kwh": "total_energy"}
STORED_TOTALS = ["session_count", "total_energy", "total_revenue"]
LOAD_MODES = ("create", "replace", "append")


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw rows from Parquet or CSV with a header (all CSV columns read as text)."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return spark.read.parquet(path)


def conform_stations(raw: DataFrame) -> DataFrame:
    """Rename aliases, cast to the declared types (unreadable numbers become null), fill defaults."""
    lower = {c.lower(): c for c in raw.columns}
    renamed = raw
    for alias, name in STATION_ALIASES.items():
        if alias in lower and name not in lower:
            renamed = renamed.withColumnRenamed(lower[alias], name)
    had_cluster = "cluster_id" in {c.lower() for c in renamed.columns}
    df = conform(renamed, schemas.STATIONS)
    cols = []
    for f in schemas.STATIONS.fields:
        c = F.col(f.name)
        if f.name in STORED_TOTALS:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif f.name == "cluster_id" and not had_cluster:
            c = F.lit(0).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def split_station_keys(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantine): exact repeats collapse; null or conflicting station_ids are quarantined."""
    distinct = stations.dropDuplicates()
    keyed = distinct.where(F.col("station_id").isNotNull()).withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    conflicting = keyed.where(F.col("_versions") > 1).drop("_versions").withColumn("reason", F.lit("conflicting_station_id"))
    # Rows without a key never meet in a window, however many there are.
    unkeyed = distinct.where(F.col("station_id").isNull()).withColumn("reason", F.lit("null_station_id"))
    return keyed.where(F.col("_versions") == 1).drop("_versions"), unkeyed.unionByName(conflicting)


def station_ingest(spark: SparkSession, raw_path: str, out_dir: str, fmt: str | None = None) -> DataFrame:
    """Conform a raw station file and write ``stations`` and ``quarantine`` snapshots under out_dir."""
    accepted, quarantine = split_station_keys(conform_stations(read_raw(spark, raw_path, fmt)))
    write_snapshot(quarantine, out_dir, "quarantine")
    return read_snapshot(spark, write_snapshot(accepted, out_dir, "stations"))


STATION_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM stations),
ok AS (SELECT station_id FROM d WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) = 1)
SELECT station_id, name, latitude, longitude, street_address, city, state, zip_code, charger_type, usage_cost,
       status, cluster_id, coalesce(session_count, 0) AS session_count, coalesce(total_energy, 0.0) AS total_energy,
       coalesce(total_revenue, 0.0) AS total_revenue, traffic_score
FROM d WHERE station_id IN (SELECT station_id FROM ok)
"""


def session_ingest(spark: SparkSession, raw: DataFrame, stations: DataFrame, table_path: str,
                   quarantine_path: str) -> DataFrame:
    """Append each new distinct session_id of a known station to the table; quarantine the rest.

    Sessions already in the table (or already quarantined) are skipped, so a
    rerun over the same input adds no rows.
    """
    shared_root(spark)
    batch = conform(raw, schemas.SESSIONS).dropDuplicates(["session_id"])
    known = stations.select("station_id").distinct()
    accepted = batch.join(known, "station_id", "left_semi").select(*schemas.SESSIONS.fieldNames())
    rejected = batch.join(known, "station_id", "left_anti").withColumn("reason", F.lit("unknown_station"))
    existing = read_if_written(spark, table_path)
    if existing is not None:
        accepted = accepted.join(existing.select("session_id"), "session_id", "left_anti")
    seen = read_if_written(spark, quarantine_path)
    if seen is not None:
        rejected = rejected.join(seen.select("session_id"), "session_id", "left_anti")
    # Both new sets are computed before either write, so appends never read what they write.
    accepted = accepted.checkpoint()
    rejected = rejected.checkpoint()
    accepted.write.mode("append").parquet(table_path)
    rejected.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(table_path)


SESSION_INGEST_SQL = """
SELECT DISTINCT * FROM charging_sessions WHERE station_id IN (SELECT station_id FROM stations)
"""


def table_load(spark: SparkSession, batch: DataFrame, target_path: str, mode: str) -> DataFrame:
    """Write batch rows into a session table, numbering them after the target's largest session_id.

    ``mode`` must be given: 'create' fails if the target exists, 'replace'
    keeps only the batch, 'append' adds it. Ids are dense: each partition of
    the (checkpointed) batch starts at the running total of the sizes of the
    partitions before it, so numbering needs no single-task sort.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, got {mode!r}")
    shared_root(spark)
    existing = read_if_written(spark, target_path)
    if mode == "create" and existing is not None:
        raise FileExistsError(f"table already exists: {target_path}")
    top = 0 if (mode == "create" or existing is None) else (existing.agg(F.max("session_id")).first()[0] or 0)
    cols = [c for c in schemas.SESSIONS.fieldNames() if c != "session_id"]
    rows = conform(batch, schemas.SESSIONS).select(*cols) \
        .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select("_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # One offset row per input partition: the broadcast is bounded by the partition count.
    numbered = rows.join(F.broadcast(offsets), "_pid").select(
        (F.lit(int(top)) + F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("long").alias("session_id"),
        *cols)
    if mode == "append":
        numbered.write.mode("append").parquet(target_path)
    else:
        staged = numbered.checkpoint()
        staged.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)

