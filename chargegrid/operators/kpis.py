"""Network KPIs over the station and session tables.

Each report is a single aggregation per table. Sessions are first reduced to
one row per session_id (a shuffle on that uniformly spread key), after which
every aggregate is a partial-then-final hash aggregate, so no single key or
task ever holds more than one group's running sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.money import exact, exact_sum, quotient_half_up, ratio_pct, round_half_up, safe_ratio
from chargegrid.sources.tables import distinct_sessions

DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)
DEFAULT_DAY = dt.date(2026, 6, 30)


def _ntz(value: dt.datetime):
    """A wall-clock timestamp literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row aggregates side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def station_counts(stations: DataFrame) -> DataFrame:
    return stations.agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.count_if(F.col("status") == "Active").alias("active_stations"),
        F.count_if(F.col("status") == "Maintenance").alias("maintenance_stations"),
        F.count_if(F.col("status") == "Offline").alias("offline_stations"),
    )


def network_summary(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stations, distinct sessions, energy, revenue and the Active share."""
    st = station_counts(stations)
    se = distinct_sessions(sessions.select("session_id", "energy_consumed_kwh", "cost")).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        exact_sum("energy_consumed_kwh").alias("_energy"),
        exact_sum("cost").alias("_revenue"),
    )
    return _one_row_join(st, se).select(
        "total_stations",
        "total_sessions",
        round_half_up(F.col("_energy")).alias("total_energy_kwh"),
        round_half_up(F.col("_revenue")).alias("total_revenue"),
        ratio_pct(F.col("active_stations"), F.col("total_stations")).alias("station_utilization"),
    )


NETWORK_SUMMARY_SQL = """
WITH st AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Active') AS active FROM stations
), se AS (
  SELECT count(*) AS n,
         coalesce(sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))), 0) AS energy,
         coalesce(sum(CAST(cost AS DECIMAL(38,10))), 0) AS revenue
  FROM (SELECT DISTINCT * FROM charging_sessions)
)
SELECT st.n AS total_stations, se.n AS total_sessions,
       CAST(round(se.energy, 2) AS DOUBLE) AS total_energy_kwh,
       CAST(round(se.revenue, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN st.n = 0 THEN 0.0 ELSE ((20000 * st.active + st.n) // (2 * st.n)) / 100.0 END AS station_utilization
FROM st, se
"""


def status_breakdown(stations: DataFrame) -> DataFrame:
    """Active, Maintenance and Offline counts (exact text) and the Active share."""
    return station_counts(stations).select(
        "total_stations", "active_stations", "maintenance_stations", "offline_stations",
        ratio_pct(F.col("active_stations"), F.col("total_stations")).alias("utilization"),
    )


STATUS_BREAKDOWN_SQL = """
SELECT count(*) AS total_stations,
       count(*) FILTER (WHERE status = 'Active') AS active_stations,
       count(*) FILTER (WHERE status = 'Maintenance') AS maintenance_stations,
       count(*) FILTER (WHERE status = 'Offline') AS offline_stations,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE ((20000 * count(*) FILTER (WHERE status = 'Active') + count(*)) // (2 * count(*))) / 100.0 END
         AS utilization
FROM stations
"""


def day_totals(sessions: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct sessions and revenue on one calendar day.

    The day test is a half-open range on session_date, which Parquet can use
    to skip row groups.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    day_rows = sessions.select("session_id", "cost", "session_date").where(
        (F.col("session_date") >= _ntz(start))
        & (F.col("session_date") < _ntz(end))
    )
    return distinct_sessions(day_rows).agg(
        F.count(F.lit(1)).alias("sessions"), exact_sum("cost").alias("_revenue")
    ).select(F.lit(day).alias("day"), "sessions", round_half_up(F.col("_revenue")).alias("revenue"))


DAY_TOTALS_SQL = """
SELECT DATE '2026-06-30' AS day, count(*) AS sessions,
       CAST(round(coalesce(sum(CAST(cost AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM charging_sessions)
WHERE session_date >= TIMESTAMP '2026-06-30 00:00:00' AND session_date < TIMESTAMP '2026-07-01 00:00:00'
"""


def _mean_half_up(col: str):
    """Exact mean of the non-null values, rounded half up; 0 when none."""
    return F.coalesce(quotient_half_up(F.sum(exact(col)), F.count(col)), F.lit(0.0))


def trailing_week_metrics(sessions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Sessions from as_of minus ``days`` to as_of, both ends inclusive."""
    start = as_of - dt.timedelta(days=days)
    rows = sessions.select("session_id", "energy_consumed_kwh", "duration_min", "cost", "session_date").where(
        F.col("session_date").between(_ntz(start), _ntz(as_of))
    )
    return distinct_sessions(rows).agg(
        F.count(F.lit(1)).alias("weekly_sessions"),
        exact_sum("energy_consumed_kwh").alias("_e"),
        exact_sum("cost").alias("_r"),
        _mean_half_up("energy_consumed_kwh").alias("avg_energy_per_session"),
        _mean_half_up("duration_min").alias("avg_duration_min"),
    ).select(
        _ntz(start).alias("period_start"),
        _ntz(as_of).alias("period_end"),
        "weekly_sessions",
        round_half_up(F.col("_e")).alias("weekly_energy_kwh"),
        round_half_up(F.col("_r")).alias("weekly_revenue"),
        "avg_energy_per_session",
        "avg_duration_min",
    )


# Half-up mean to cents in integer arithmetic: s is the sum in cents, c the count.
TRAILING_WEEK_METRICS_SQL = """
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM charging_sessions)
  WHERE session_date BETWEEN TIMESTAMP '2026-06-23 23:59:59' AND TIMESTAMP '2026-06-30 23:59:59'
), a AS (
  SELECT count(*) AS n,
         coalesce(sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))), 0) AS e,
         coalesce(sum(CAST(cost AS DECIMAL(38,10))), 0) AS r,
         CAST(sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))) * 100 AS HUGEINT) AS es, count(energy_consumed_kwh) AS ec,
         CAST(sum(CAST(duration_min AS DECIMAL(38,10))) * 100 AS HUGEINT) AS ds, count(duration_min) AS dc
  FROM w
)
SELECT CAST(TIMESTAMP '2026-06-23 23:59:59' AS TIMESTAMP) AS period_start,
       CAST(TIMESTAMP '2026-06-30 23:59:59' AS TIMESTAMP) AS period_end,
       n AS weekly_sessions,
       CAST(round(e, 2) AS DOUBLE) AS weekly_energy_kwh,
       CAST(round(r, 2) AS DOUBLE) AS weekly_revenue,
       CASE WHEN ec = 0 THEN 0.0 ELSE sign(es) * ((2 * abs(es) + ec) // (2 * ec)) / 100.0 END AS avg_energy_per_session,
       CASE WHEN dc = 0 THEN 0.0 ELSE sign(ds) * ((2 * abs(ds) + dc) // (2 * dc)) / 100.0 END AS avg_duration_min
FROM a
"""


def usage_stats(sessions: DataFrame) -> DataFrame:
    """All-time distinct sessions, energy, mean duration and mean energy, unrounded."""
    return distinct_sessions(sessions.select("session_id", "energy_consumed_kwh", "duration_min")).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("total_energy"),
        F.coalesce(F.avg("duration_min"), F.lit(0.0)).alias("avg_duration"),
        F.coalesce(F.avg("energy_consumed_kwh"), F.lit(0.0)).alias("avg_energy"),
    )


USAGE_STATS_SQL = """
SELECT count(*) AS total_sessions,
       coalesce(sum(energy_consumed_kwh), 0.0) AS total_energy,
       coalesce(avg(duration_min), 0.0) AS avg_duration,
       coalesce(avg(energy_consumed_kwh), 0.0) AS avg_energy
FROM (SELECT DISTINCT * FROM charging_sessions)
"""


def efficiency_kpis(summary: DataFrame, period_days: float = 30) -> DataFrame:
    """Ratios over the rounded network summary; a zero denominator gives 0."""
    return summary.select(*_efficiency_columns(period_days), F.col("station_utilization").alias("utilization"))


def _efficiency_columns(period_days: float):
    s = F.col
    return [
        safe_ratio(s("total_sessions"), F.lit(float(period_days))).alias("sessions_per_day"),
        safe_ratio(s("total_energy_kwh"), s("total_sessions")).alias("energy_per_session"),
        safe_ratio(s("total_revenue"), s("total_sessions")).alias("revenue_per_session"),
        safe_ratio(s("total_revenue"), s("total_energy_kwh")).alias("revenue_per_kwh"),
        safe_ratio(s("total_revenue"), s("total_stations")).alias("revenue_per_station"),
        safe_ratio(s("total_sessions"), s("total_stations")).alias("sessions_per_station"),
    ]


EFFICIENCY_KPIS_SQL = f"""
WITH s AS ({NETWORK_SUMMARY_SQL})
SELECT CAST(total_sessions AS DOUBLE) / 30 AS sessions_per_day,
       CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_energy_kwh / total_sessions END AS energy_per_session,
       CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_revenue / total_sessions END AS revenue_per_session,
       CASE WHEN total_energy_kwh = 0 THEN 0.0 ELSE total_revenue / total_energy_kwh END AS revenue_per_kwh,
       CASE WHEN total_stations = 0 THEN 0.0 ELSE total_revenue / total_stations END AS revenue_per_station,
       CASE WHEN total_stations = 0 THEN 0.0 ELSE CAST(total_sessions AS DOUBLE) / total_stations END AS sessions_per_station,
       station_utilization AS utilization
FROM s
"""

# Advice thresholds: utilization below 50 is labelled Low; the actions fire when
# utilization < 60, revenue per kWh < 0.25 and energy per session < 15.
LOW_UTILIZATION = 50.0
MARKETING_UTILIZATION = 60.0
MIN_REVENUE_PER_KWH = 0.25
MIN_ENERGY_PER_SESSION = 15.0


def _advice_columns(utilization, revenue_per_kwh, energy_per_session):
    label = F.when(utilization < LOW_UTILIZATION, F.lit("Low")).otherwise(F.lit("Good"))
    actions = F.array_compact(F.array(
        F.when(utilization < MARKETING_UTILIZATION, F.lit("expand_marketing")),
        F.when(revenue_per_kwh < MIN_REVENUE_PER_KWH, F.lit("review_pricing")),
        F.when(energy_per_session < MIN_ENERGY_PER_SESSION, F.lit("promote_longer_sessions")),
    ))
    actions = F.when(F.size(actions) == 0, F.array(F.lit("optimal"))).otherwise(actions)
    return label, actions


def kpi_advice(kpis: DataFrame) -> DataFrame:
    """(kind, code) rows: one utilization label, then the recommended actions."""
    label, actions = _advice_columns(F.col("utilization"), F.col("revenue_per_kwh"), F.col("energy_per_session"))
    rows = kpis.select(F.array(
        F.struct(F.lit("label").alias("kind"), label.alias("code")),
    ).alias("l"), F.transform(actions, lambda a: F.struct(F.lit("action").alias("kind"), a.alias("code"))).alias("a"))
    return rows.select(F.explode(F.concat("l", "a")).alias("r")).select("r.kind", "r.code")


KPI_ADVICE_SQL = f"""
WITH k AS ({EFFICIENCY_KPIS_SQL}),
acts AS (
  SELECT 'expand_marketing' AS code FROM k WHERE utilization < 60
  UNION ALL SELECT 'review_pricing' FROM k WHERE revenue_per_kwh < 0.25
  UNION ALL SELECT 'promote_longer_sessions' FROM k WHERE energy_per_session < 15
)
SELECT 'label' AS kind, CASE WHEN utilization < 50 THEN 'Low' ELSE 'Good' END AS code FROM k
UNION ALL SELECT 'action', code FROM acts
UNION ALL SELECT 'action', 'optimal' WHERE NOT EXISTS (SELECT 1 FROM acts)
"""


def overview_kpis(stations: DataFrame, sessions: DataFrame, period_days: float = 30) -> DataFrame:
    """Summary, ratios, label and actions in one row, one aggregation per table."""
    summary = network_summary(stations, sessions)
    ratios = summary.select("*", *_efficiency_columns(period_days))
    label, actions = _advice_columns(F.col("station_utilization"), F.col("revenue_per_kwh"), F.col("energy_per_session"))
    return ratios.select("*", label.alias("utilization_label"), actions.alias("actions"))


def weekday_sessions(sessions: DataFrame, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct sessions on each of the 7 calendar days ending on ``as_of``; 0 when none."""
    first = as_of - dt.timedelta(days=6)
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    spark = sessions.sparkSession
    days = spark.range(7).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    counts = distinct_sessions(
        sessions.select("session_id", "session_date").where(
            (F.col("session_date") >= _ntz(start))
            & (F.col("session_date") < _ntz(end))
        )
    ).groupBy(F.to_date("session_date").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    return days.join(counts, "day", "left").select(
        "day", F.weekday("day").alias("weekday"), F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")
    )


WEEKDAY_SESSIONS_SQL = """
WITH d AS (SELECT CAST(DATE '2026-06-24' + CAST(i AS INTEGER) AS DATE) AS day FROM range(7) t(i)),
c AS (SELECT CAST(session_date AS DATE) AS day, count(*) AS n FROM (SELECT DISTINCT * FROM charging_sessions)
      WHERE session_date IS NOT NULL GROUP BY 1)
SELECT d.day, CAST(isodow(d.day) - 1 AS INTEGER) AS weekday, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions
FROM d LEFT JOIN c ON d.day = c.day
"""


def _latest(sessions: DataFrame, n: int) -> DataFrame:
    """The sessions with the n highest ids and their ``rank``, each id once.

    Copies of a session share a rank, so ranks can be given before they are
    removed. Every task then keeps its own n best ids and only those are shuffled.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col("session_id").desc()))
    if n > int(sessions.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark limits groups within tasks up to that rank only.
        sessions = distinct_sessions(sessions).orderBy(F.col("session_id").desc()).limit(n)
    return sessions.withColumn("rank", rank).where(F.col("rank") <= n).dropDuplicates(["session_id"])


def latest_sessions(sessions: DataFrame, n: int = 100) -> DataFrame:
    """The n highest distinct session ids, rank 1 first."""
    return _latest(sessions, n).select("rank", "session_id", "station_id", "energy_consumed_kwh", "duration_min", "cost", "session_date")


LATEST_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY session_id DESC) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT * FROM charging_sessions) ORDER BY session_id DESC LIMIT 100
"""


def energy_cost_fit(sessions: DataFrame, n: int = 1000) -> DataFrame:
    """Least-squares line of cost on energy over the n most recent sessions."""
    recent = _latest(sessions.select("session_id", "energy_consumed_kwh", "cost"), n).where(F.col("energy_consumed_kwh").isNotNull() & F.col("cost").isNotNull())
    fit = recent.agg(
        F.regr_slope("cost", "energy_consumed_kwh").alias("slope"),
        F.regr_intercept("cost", "energy_consumed_kwh").alias("intercept"),
        F.regr_r2("cost", "energy_consumed_kwh").alias("r2"),
        F.count(F.lit(1)).alias("n_points"),
        F.var_pop("energy_consumed_kwh").alias("_vx"),
        F.var_pop("cost").alias("_vy"),
    )
    ok = (F.col("n_points") >= 2) & (F.col("_vx") > 0)
    return fit.select(
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("r2")).alias("r2"),
        "n_points",
    )


ENERGY_COST_FIT_SQL = """
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM charging_sessions) ORDER BY session_id DESC LIMIT 1000
), p AS (SELECT * FROM r WHERE energy_consumed_kwh IS NOT NULL AND cost IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND var_pop(energy_consumed_kwh) > 0 THEN regr_slope(cost, energy_consumed_kwh) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(energy_consumed_kwh) > 0 THEN regr_intercept(cost, energy_consumed_kwh) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(energy_consumed_kwh) > 0 AND var_pop(cost) > 0 THEN regr_r2(cost, energy_consumed_kwh) END AS r2,
       count(*) AS n_points
FROM p
"""


def city_network_summary(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """The network summary per lower(trim(city)) group.

    Sessions are aggregated per station before the join, so the join carries
    one row per station rather than one per session.
    """
    per_station = distinct_sessions(
        sessions.select("session_id", "station_id", "energy_consumed_kwh", "cost")
    ).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(exact("energy_consumed_kwh")).alias("_e"),
        F.sum(exact("cost")).alias("_r"),
    )
    keyed = stations.select("station_id", F.lower(F.trim("city")).alias("city_key"), "status")
    joined = keyed.join(per_station, "station_id", "left")
    agg = joined.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("status") == "Active").alias("active_stations"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("sessions"),
        exact_sum("_e").alias("_e"),
        exact_sum("_r").alias("_r"),
    )
    return agg.select(
        "city_key", "stations", "active_stations",
        ratio_pct(F.col("active_stations"), F.col("stations")).alias("utilization"),
        "sessions",
        round_half_up(F.col("_e")).alias("energy_kwh"),
        round_half_up(F.col("_r")).alias("revenue"),
    )


CITY_NETWORK_SUMMARY_SQL = """
WITH ps AS (
  SELECT station_id, count(*) AS n,
         sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))) AS e, sum(CAST(cost AS DECIMAL(38,10))) AS r
  FROM (SELECT DISTINCT * FROM charging_sessions) GROUP BY station_id
), g AS (
  SELECT lower(trim(s.city)) AS city_key, count(*) AS stations,
         count(*) FILTER (WHERE s.status = 'Active') AS active_stations,
         CAST(coalesce(sum(ps.n), 0) AS BIGINT) AS sessions,
         coalesce(sum(ps.e), 0) AS e, coalesce(sum(ps.r), 0) AS r
  FROM stations s LEFT JOIN ps ON s.station_id = ps.station_id
  GROUP BY 1
)
SELECT city_key, stations, active_stations,
       ((20000 * active_stations + stations) // (2 * stations)) / 100.0 AS utilization,
       sessions, CAST(round(e, 2) AS DOUBLE) AS energy_kwh, CAST(round(r, 2) AS DOUBLE) AS revenue
FROM g
"""


OVERVIEW_KPIS_SQL = f"""
WITH s AS ({NETWORK_SUMMARY_SQL}),
k AS (
  SELECT s.*, CAST(total_sessions AS DOUBLE) / 30 AS sessions_per_day,
         CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_energy_kwh / total_sessions END AS energy_per_session,
         CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_revenue / total_sessions END AS revenue_per_session,
         CASE WHEN total_energy_kwh = 0 THEN 0.0 ELSE total_revenue / total_energy_kwh END AS revenue_per_kwh,
         CASE WHEN total_stations = 0 THEN 0.0 ELSE total_revenue / total_stations END AS revenue_per_station,
         CASE WHEN total_stations = 0 THEN 0.0 ELSE CAST(total_sessions AS DOUBLE) / total_stations END AS sessions_per_station
  FROM s
), a AS (
  SELECT k.*, list_filter([CASE WHEN station_utilization < 60 THEN 'expand_marketing' END,
                           CASE WHEN revenue_per_kwh < 0.25 THEN 'review_pricing' END,
                           CASE WHEN energy_per_session < 15 THEN 'promote_longer_sessions' END], lambda x: x IS NOT NULL) AS acts
  FROM k
)
SELECT total_stations, total_sessions, total_energy_kwh, total_revenue, station_utilization, sessions_per_day,
       energy_per_session, revenue_per_session, revenue_per_kwh, revenue_per_station, sessions_per_station,
       CASE WHEN station_utilization < 50 THEN 'Low' ELSE 'Good' END AS utilization_label,
       CASE WHEN len(acts) = 0 THEN ['optimal'] ELSE acts END AS actions
FROM a
"""
