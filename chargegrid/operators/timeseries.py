"""Daily demand series per station and the forecasting features built on them.

Everything here is keyed by station_id and ordered by day. Windows are
partitioned by station, and a station's series is at most one row per
calendar day, so even the busiest station is a small partition: the hot
station's many sessions collapse into its daily rows in the first
(partial, then final) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.sources.tables import distinct_sessions

LAGS = (1, 7, 14)
ROLLS = (3, 7)
MIN_ACTIVE_DAYS = 30
HOLDOUT_DAYS = 14

FEATURE_COLUMNS = [
    *[f"sessions_lag_{k}" for k in LAGS],
    *[f"energy_lag_{k}" for k in LAGS],
    *[f"sessions_roll_{n}" for n in ROLLS],
    *[f"energy_roll_{n}" for n in ROLLS],
    "dayofweek",
    "month",
]


def station_daily(sessions: DataFrame) -> DataFrame:
    """(station_id, session_day, daily_sessions, daily_energy) over distinct dated sessions."""
    s = distinct_sessions(
        sessions.select("session_id", "station_id", "energy_consumed_kwh", "session_date")
        .where(F.col("session_date").isNotNull())
    )
    return s.groupBy("station_id", F.to_date("session_date").alias("session_day")).agg(
        F.count(F.lit(1)).alias("daily_sessions"),
        F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("daily_energy"),
    )


STATION_DAILY_SQL = """
SELECT station_id, CAST(session_date AS DATE) AS session_day, count(*) AS daily_sessions,
       coalesce(sum(energy_consumed_kwh), 0.0) AS daily_energy
FROM (SELECT DISTINCT * FROM charging_sessions) WHERE session_date IS NOT NULL GROUP BY 1, 2
"""


def forecast_eligible(daily: DataFrame, min_days: int = MIN_ACTIVE_DAYS) -> DataFrame:
    """Stations with at least ``min_days`` days that have sessions."""
    return daily.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("session_day").alias("first_day"),
        F.max("session_day").alias("last_day"),
    ).where(F.col("active_days") >= min_days)


FORECAST_ELIGIBLE_SQL = f"""
SELECT station_id, count(*) AS active_days, min(session_day) AS first_day, max(session_day) AS last_day
FROM ({STATION_DAILY_SQL}) GROUP BY station_id HAVING count(*) >= 30
"""


def daily_gap_fill(daily: DataFrame) -> DataFrame:
    """Every day between each station's own first and last day; missing days are zeros."""
    span = daily.groupBy("station_id").agg(F.min("session_day").alias("_lo"), F.max("session_day").alias("_hi"))
    days = span.select("station_id", F.explode(F.sequence("_lo", "_hi")).alias("session_day"))
    return days.join(daily, ["station_id", "session_day"], "left").select(
        "station_id", "session_day",
        F.coalesce("daily_sessions", F.lit(0)).cast("long").alias("daily_sessions"),
        F.coalesce("daily_energy", F.lit(0.0)).alias("daily_energy"),
    )


DAILY_GAP_FILL_SQL = f"""
WITH d AS ({STATION_DAILY_SQL}),
s AS (SELECT station_id, min(session_day) AS lo, max(session_day) AS hi FROM d GROUP BY station_id),
g AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS session_day FROM s)
SELECT g.station_id, g.session_day, CAST(coalesce(d.daily_sessions, 0) AS BIGINT) AS daily_sessions,
       coalesce(d.daily_energy, 0.0) AS daily_energy
FROM g LEFT JOIN d ON g.station_id = d.station_id AND g.session_day = d.session_day
"""

def _by_station():
    return Window.partitionBy("station_id").orderBy("session_day")


def lag_columns(lags=LAGS):
    """Lag k of both series, 0 before the series starts (the series is dense, so k rows = k days)."""
    cols = []
    for name, src in (("sessions", "daily_sessions"), ("energy", "daily_energy")):
        for k in lags:
            cols.append(F.lag(F.col(src).cast("double"), k, 0.0).over(_by_station()).alias(f"{name}_lag_{k}"))
    return cols


def rolling_columns(windows=ROLLS):
    """Mean of the previous n days, excluding the day itself; 0 on the first day."""
    cols = []
    for name, src in (("sessions", "daily_sessions"), ("energy", "daily_energy")):
        for n in windows:
            w = _by_station().rowsBetween(-n, -1)
            cols.append(F.coalesce(F.avg(F.col(src).cast("double")).over(w), F.lit(0.0)).alias(f"{name}_roll_{n}"))
    return cols


def calendar_columns():
    return [F.weekday("session_day").alias("dayofweek"), F.month("session_day").alias("month")]


def lag_features(dense: DataFrame, lags=LAGS) -> DataFrame:
    return dense.select("station_id", "session_day", *lag_columns(lags))


def rolling_features(dense: DataFrame, windows=ROLLS) -> DataFrame:
    return dense.select("station_id", "session_day", *rolling_columns(windows))


def calendar_features(dense: DataFrame) -> DataFrame:
    return dense.select("station_id", "session_day", *calendar_columns())


def _lag_sql(src: str, name: str) -> str:
    return ",\n".join(
        f"coalesce(CAST(lag({src}, {k}) OVER w AS DOUBLE), 0.0) AS {name}_lag_{k}" for k in LAGS)


LAG_FEATURES_SQL = f"""
SELECT station_id, session_day,
  {_lag_sql('daily_sessions', 'sessions')},
  {_lag_sql('daily_energy', 'energy')}
FROM ({DAILY_GAP_FILL_SQL}) WINDOW w AS (PARTITION BY station_id ORDER BY session_day)
"""

ROLLING_FEATURES_SQL = f"""
SELECT station_id, session_day,
  coalesce(avg(CAST(daily_sessions AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS sessions_roll_3,
  coalesce(avg(CAST(daily_sessions AS DOUBLE)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS sessions_roll_7,
  coalesce(avg(daily_energy) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS energy_roll_3,
  coalesce(avg(daily_energy) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS energy_roll_7
FROM ({DAILY_GAP_FILL_SQL}) WINDOW w AS (PARTITION BY station_id ORDER BY session_day)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT station_id, session_day, CAST(isodow(session_day) - 1 AS INTEGER) AS dayofweek,
       CAST(month(session_day) AS INTEGER) AS month
FROM ({DAILY_GAP_FILL_SQL})
"""


def holdout_split(dense: DataFrame, eligible: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Dense rows of eligible stations, with is_holdout for each station's last ``days`` days."""
    d = dense.join(eligible.select("station_id"), "station_id", "left_semi")
    last_first = Window.partitionBy("station_id").orderBy(F.col("session_day").desc())
    return d.withColumn("is_holdout", F.row_number().over(last_first) <= days)


HOLDOUT_SPLIT_SQL = f"""
SELECT station_id, session_day,
       row_number() OVER (PARTITION BY station_id ORDER BY session_day DESC) <= 14 AS is_holdout
FROM ({DAILY_GAP_FILL_SQL}) WHERE station_id IN (SELECT station_id FROM ({FORECAST_ELIGIBLE_SQL}))
"""


def forecast_features(sessions: DataFrame, min_days: int = MIN_ACTIVE_DAYS, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Dense daily rows of eligible stations with targets, the 12 features and is_holdout."""
    daily = station_daily(sessions)
    eligible = forecast_eligible(daily, min_days)
    dense = daily_gap_fill(daily.join(eligible.select("station_id"), "station_id", "left_semi"))
    feats = dense.select("station_id", "session_day", "daily_sessions", "daily_energy",
                         *lag_columns(), *rolling_columns(), *calendar_columns())
    last_first = Window.partitionBy("station_id").orderBy(F.col("session_day").desc())
    return feats.withColumn("is_holdout", F.row_number().over(last_first) <= holdout_days)
