"""CSV exports of the station and session tables, and the table audit.

Exports write a folder of CSV part files, each with a header line. Text is
quoted when it holds a separator, quote or line break (quotes doubled), so
reading the folder back with the same options returns the same values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid import schemas
from chargegrid.sources.tables import table_path

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On read, an unquoted empty field is null and a quoted empty field ("") is the empty string:
# the parser reports the former as the null marker, which must then differ from "".
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

STATION_EXPORT = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("street_address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip_code", T.StringType()),
    T.StructField("charger_type", T.StringType()), T.StructField("usage_cost", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("session_count", T.LongType()),
    T.StructField("total_energy_kwh", T.DoubleType()), T.StructField("total_revenue", T.DoubleType()),
])

SESSION_EXPORT = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("station_id", T.LongType()),
    T.StructField("session_date", T.StringType()), T.StructField("energy_consumed_kwh", T.DoubleType()),
    T.StructField("duration_min", T.DoubleType()), T.StructField("cost", T.DoubleType()),
])


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def station_csv_export(stations: DataFrame, path: str) -> DataFrame:
    """Write the 14 export columns (energy as total_energy_kwh, null totals as 0); return the file read back."""
    out = stations.select(
        *[F.col(c) for c in STATION_EXPORT.fieldNames()[:11]],
        "session_count",
        F.coalesce("total_energy", F.lit(0.0)).alias("total_energy_kwh"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )
    _write_csv(out, path)
    return read_csv(stations.sparkSession, path, STATION_EXPORT)


STATION_CSV_EXPORT_SQL = """
SELECT station_id, name, latitude, longitude, street_address, city, state, zip_code, charger_type, usage_cost,
       status, session_count, coalesce(total_energy, 0.0) AS total_energy_kwh, coalesce(total_revenue, 0.0) AS total_revenue
FROM stations
"""


def session_csv_export(sessions: DataFrame, path: str) -> DataFrame:
    """Write sessions in session_id order with start times as text to the second; return the file read back.

    The global order is a range-partitioned sort, so part files are written
    in parallel and concatenate in session_id order.
    """
    out = sessions.select(
        "session_id", "station_id", F.date_format("session_date", "yyyy-MM-dd HH:mm:ss").alias("session_date"),
        "energy_consumed_kwh", "duration_min", "cost").orderBy("session_id")
    _write_csv(out, path)
    return read_csv(sessions.sparkSession, path, SESSION_EXPORT)


SESSION_CSV_EXPORT_SQL = """
SELECT session_id, station_id, strftime(session_date, '%Y-%m-%d %H:%M:%S') AS session_date,
       energy_consumed_kwh, duration_min, cost
FROM charging_sessions
"""

# Tables the audit expects and their declared columns.
AUDIT_TABLES = {
    "stations": schemas.STATION_CORE_COLUMNS,
    "charging_sessions": schemas.SESSIONS.fieldNames(),
    "users": schemas.USERS.fieldNames(),
}


def table_audit(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    """Per expected table: present, row count and the declared columns it lacks (case-blind)."""
    expected = expected or AUDIT_TABLES
    parts = []
    for name, declared in expected.items():
        try:
            df = spark.read.parquet(table_path(data_dir, name))
        except AnalysisException:
            parts.append(spark.createDataFrame(
                [(name, False, None, None)], "table_name string, present boolean, n_rows long, missing array<string>"))
            continue
        have = {c.lower() for c in df.columns}
        missing = [c for c in declared if c.lower() not in have]
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"), "n_rows",
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_AUDIT_SQL = """
SELECT 'stations' AS table_name, true AS present, (SELECT count(*) FROM stations) AS n_rows, CAST([] AS VARCHAR[]) AS missing
UNION ALL SELECT 'charging_sessions', true, (SELECT count(*) FROM charging_sessions), CAST([] AS VARCHAR[])
UNION ALL SELECT 'users', false, NULL, NULL
"""
