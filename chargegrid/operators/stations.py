"""Station-level operators: tariffs, totals, features, filters, facets and top-k.

Session-derived station measures aggregate sessions per station first and
join the (at most one row per station) result to the station table, so the
join never carries per-session rows. Top-k reports use ``orderBy().limit()``,
which Spark runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.money import exact, exact_sum, round_half_up, safe_ratio
from chargegrid.functions.tariff import tariff_columns, tariff_sql
from chargegrid.sources.tables import distinct_sessions

# ---------------------------------------------------------------- tariffs


def tariff_normalize(stations: DataFrame) -> DataFrame:
    """(station_id, price_per_kwh, session_fee, label) from the free-text usage_cost."""
    price, fee, label = tariff_columns(F.col("usage_cost"))
    return stations.select("station_id", price.alias("price_per_kwh"), fee.alias("session_fee"), label.alias("label"))


TARIFF_NORMALIZE_SQL = f"SELECT station_id, {tariff_sql('usage_cost')} FROM stations"

# ------------------------------------------------------- session measures


def session_measures(sessions: DataFrame) -> DataFrame:
    """Per station: distinct sessions, sums and non-null counts of energy, duration and cost."""
    return distinct_sessions(
        sessions.select("session_id", "station_id", "energy_consumed_kwh", "duration_min", "cost")
    ).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("energy_consumed_kwh").alias("_e"),
        F.avg("energy_consumed_kwh").alias("_ae"),
        F.avg("duration_min").alias("_ad"),
        F.sum("cost").alias("_r"),
        F.sum(exact("energy_consumed_kwh")).alias("_ex"),
        F.sum(exact("cost")).alias("_rx"),
    )


def station_features(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """One feature row per station; idle stations get zeros."""
    m = session_measures(sessions)
    return stations.select("station_id", "latitude", "longitude", "charger_type").join(m, "station_id", "left").select(
        "station_id", "latitude", "longitude", "charger_type",
        F.coalesce("_n", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("_ae", F.lit(0.0)).alias("avg_energy"),
        F.coalesce("_ad", F.lit(0.0)).alias("avg_duration"),
        F.coalesce("_e", F.lit(0.0)).alias("total_energy"),
        F.coalesce("_r", F.lit(0.0)).alias("total_revenue"),
    )


STATION_FEATURES_SQL = """
WITH m AS (
  SELECT station_id, count(*) AS n, sum(energy_consumed_kwh) AS e, avg(energy_consumed_kwh) AS ae,
         avg(duration_min) AS ad, sum(cost) AS r
  FROM (SELECT DISTINCT * FROM charging_sessions) GROUP BY station_id
)
SELECT s.station_id, s.latitude, s.longitude, s.charger_type,
       CAST(coalesce(m.n, 0) AS BIGINT) AS total_sessions, coalesce(m.ae, 0.0) AS avg_energy,
       coalesce(m.ad, 0.0) AS avg_duration, coalesce(m.e, 0.0) AS total_energy, coalesce(m.r, 0.0) AS total_revenue
FROM stations s LEFT JOIN m ON s.station_id = m.station_id
"""


def station_totals_refresh(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """The full station table with session_count, total_energy and total_revenue recomputed."""
    m = session_measures(sessions).select("station_id", "_n", "_ex", "_rx")
    cols = stations.columns
    refreshed = stations.join(m, "station_id", "left").select(*[
        F.coalesce("_n", F.lit(0)).cast("long").alias("session_count") if c == "session_count"
        else round_half_up(F.coalesce("_ex", F.lit(0).cast("decimal(38,10)"))).alias("total_energy") if c == "total_energy"
        else round_half_up(F.coalesce("_rx", F.lit(0).cast("decimal(38,10)"))).alias("total_revenue") if c == "total_revenue"
        else F.col(c)
        for c in cols
    ])
    return refreshed


STATION_TOTALS_REFRESH_SQL = """
WITH m AS (
  SELECT station_id, count(*) AS n, sum(CAST(energy_consumed_kwh AS DECIMAL(38,10))) AS e,
         sum(CAST(cost AS DECIMAL(38,10))) AS r
  FROM (SELECT DISTINCT * FROM charging_sessions) GROUP BY station_id
)
SELECT s.station_id, CAST(coalesce(m.n, 0) AS BIGINT) AS session_count,
       CAST(round(coalesce(m.e, 0), 2) AS DOUBLE) AS total_energy,
       CAST(round(coalesce(m.r, 0), 2) AS DOUBLE) AS total_revenue,
       s.name, s.city, s.charger_type, s.usage_cost, s.status, s.cluster_id
FROM stations s LEFT JOIN m ON s.station_id = m.station_id
"""


def cluster_writeback(stations: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace cluster_id by key from ``labels(station_id, cluster_id)``; others keep theirs."""
    new = labels.select("station_id", F.col("cluster_id").cast("int").alias("_new")).dropDuplicates(["station_id"])
    return stations.join(new, "station_id", "left").select(*[
        F.coalesce("_new", "cluster_id").alias("cluster_id") if c == "cluster_id" else F.col(c)
        for c in stations.columns
    ])


# ------------------------------------------------------ session pricing


def session_rating(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Price each distinct session from its station's normalized tariff, to the cent."""
    tariffs = tariff_normalize(stations).select("station_id", "price_per_kwh", "session_fee")
    s = distinct_sessions(sessions.select("session_id", "station_id", "energy_consumed_kwh", "cost"))
    j = s.join(tariffs, "station_id", "left")
    rated = round_half_up(
        F.col("energy_consumed_kwh").cast("decimal(20,4)") * F.col("price_per_kwh").cast("decimal(20,10)")
        + F.col("session_fee").cast("decimal(20,10)")
    )
    return j.select(
        "session_id", "station_id", "energy_consumed_kwh",
        rated.alias("rated_cost"),
        F.col("cost").alias("billed_cost"),
    ).withColumn(
        "cost_differs",
        F.when(F.col("rated_cost").isNotNull() & F.col("billed_cost").isNotNull(), F.col("rated_cost") != F.col("billed_cost")),
    )


SESSION_RATING_SQL = f"""
WITH t AS (SELECT station_id, {tariff_sql('usage_cost')} FROM stations),
r AS (
  SELECT s.session_id, s.station_id, s.energy_consumed_kwh,
         CAST(round(CAST(s.energy_consumed_kwh AS DECIMAL(20,4)) * CAST(t.price_per_kwh AS DECIMAL(20,10))
                    + CAST(t.session_fee AS DECIMAL(20,10)), 2) AS DOUBLE) AS rated_cost,
         s.cost AS billed_cost
  FROM (SELECT DISTINCT * FROM charging_sessions) s LEFT JOIN t ON s.station_id = t.station_id
)
SELECT *, CASE WHEN rated_cost IS NOT NULL AND billed_cost IS NOT NULL THEN rated_cost <> billed_cost END AS cost_differs FROM r
"""

# Meter bounds per charger type (kWh low, kWh high, minutes low, minutes high).
# Any other type, a null type or an unknown station uses the last row.
CHARGER_BOUNDS = {
    "Level 2": (4.0, 45.0, 20.0, 480.0),
    "DC Fast": (8.0, 120.0, 5.0, 180.0),
    "CCS": (8.0, 120.0, 5.0, 180.0),
    "CHAdeMO": (8.0, 120.0, 5.0, 180.0),
}
OTHER_BOUNDS = (10.0, 150.0, 5.0, 120.0)


def _bound(i: int):
    """Bound ``i`` of CHARGER_BOUNDS for the row's charger_type, as one CASE expression."""
    out = None
    for charger, b in CHARGER_BOUNDS.items():
        test = F.col("charger_type") == charger
        out = F.when(test, F.lit(b[i])) if out is None else out.when(test, F.lit(b[i]))
    return out.otherwise(F.lit(OTHER_BOUNDS[i]))


def session_clamp(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Clip energy and duration into the charger's bounds and flag changed sessions."""
    s = distinct_sessions(sessions).join(stations.select("station_id", "charger_type"), "station_id", "left")
    e, d = F.col("energy_consumed_kwh"), F.col("duration_min")
    e2 = F.least(F.greatest(e, _bound(0)), _bound(1))
    d2 = F.least(F.greatest(d, _bound(2)), _bound(3))
    return s.select(
        "session_id", "station_id",
        F.when(e.isNotNull(), e2).alias("energy_consumed_kwh"),
        F.when(d.isNotNull(), d2).alias("duration_min"),
        "cost", "session_date",
        (F.coalesce(e != e2, F.lit(False)) | F.coalesce(d != d2, F.lit(False))).alias("was_clamped"),
    )


SESSION_CLAMP_SQL = """
WITH b AS (
  SELECT s.*,
    CASE st.charger_type WHEN 'Level 2' THEN 4.0 WHEN 'DC Fast' THEN 8.0 WHEN 'CCS' THEN 8.0 WHEN 'CHAdeMO' THEN 8.0 ELSE 10.0 END AS elo,
    CASE st.charger_type WHEN 'Level 2' THEN 45.0 WHEN 'DC Fast' THEN 120.0 WHEN 'CCS' THEN 120.0 WHEN 'CHAdeMO' THEN 120.0 ELSE 150.0 END AS ehi,
    CASE st.charger_type WHEN 'Level 2' THEN 20.0 WHEN 'DC Fast' THEN 5.0 WHEN 'CCS' THEN 5.0 WHEN 'CHAdeMO' THEN 5.0 ELSE 5.0 END AS dlo,
    CASE st.charger_type WHEN 'Level 2' THEN 480.0 WHEN 'DC Fast' THEN 180.0 WHEN 'CCS' THEN 180.0 WHEN 'CHAdeMO' THEN 180.0 ELSE 120.0 END AS dhi
  FROM (SELECT DISTINCT * FROM charging_sessions) s LEFT JOIN stations st ON s.station_id = st.station_id
)
SELECT session_id, station_id,
       CASE WHEN energy_consumed_kwh IS NOT NULL THEN least(greatest(energy_consumed_kwh, elo), ehi) END AS energy_consumed_kwh,
       CASE WHEN duration_min IS NOT NULL THEN least(greatest(duration_min, dlo), dhi) END AS duration_min,
       cost, session_date,
       coalesce(energy_consumed_kwh <> least(greatest(energy_consumed_kwh, elo), ehi), false)
         OR coalesce(duration_min <> least(greatest(duration_min, dlo), dhi), false) AS was_clamped
FROM b
"""

# ------------------------------------------------------------- filters


def station_facet_filter(stations: DataFrame, city=None, charger_type=None, status=None) -> DataFrame:
    """Stations whose set parameters all equal the column exactly (null never matches)."""
    cond = F.lit(True)
    for col, value in (("city", city), ("charger_type", charger_type), ("status", status)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return stations.where(cond).select("station_id", "name", "city", "charger_type", "status")


def station_multi_filter(stations: DataFrame, clusters=(), chargers=()) -> DataFrame:
    """Stations in the chosen clusters and charger types; empty means no filter, Unknown matches null."""
    cond = F.lit(True)
    if clusters:
        cond = cond & F.col("cluster_id").isin([int(c) for c in clusters])
    if chargers:
        named = [c for c in chargers]
        charger_ok = F.coalesce(F.col("charger_type").isin(named), F.lit(False))
        if "Unknown" in named:
            charger_ok = charger_ok | F.col("charger_type").isNull()
        cond = cond & charger_ok
    return stations.where(F.coalesce(cond, F.lit(False))).select("station_id", "cluster_id", "charger_type")


def revenue_range_filter(stations: DataFrame, lo=None, hi=None) -> DataFrame:
    """Stations with lo <= stored revenue (null read as 0) <= hi.

    Unset bounds default to floor(min) and ceil(max) of the revenue, which
    keep every station, so an unset bound simply applies no test.
    """
    rev = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (rev >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (rev <= F.lit(float(hi)))
    return stations.where(cond).select("station_id", rev.alias("total_revenue"))


# --------------------------------------------------- facets and profiles


def facet_values(stations: DataFrame) -> DataFrame:
    """Distinct non-null filter values per facet, numbered in ascending order."""
    parts = []
    for facet in ("city", "charger_type", "status"):
        parts.append(stations.where(F.col(facet).isNotNull()).select(
            F.lit(facet).alias("facet"), F.col(facet).alias("value"), F.lit(None).cast("long").alias("num")).distinct())
    parts.append(stations.where(F.col("cluster_id").isNotNull()).select(
        F.lit("cluster_id").alias("facet"), F.col("cluster_id").cast("string").alias("value"),
        F.col("cluster_id").cast("long").alias("num")).distinct())
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    w = Window.partitionBy("facet").orderBy(F.col("num").asc_nulls_first(), F.col("value"))
    return allv.select("facet", "value", F.row_number().over(w).cast("int").alias("ordinal"))


FACET_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'city' AS facet, city AS value, NULL::BIGINT AS num FROM stations WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'charger_type', charger_type, NULL FROM stations WHERE charger_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'status', status, NULL FROM stations WHERE status IS NOT NULL
  UNION ALL SELECT DISTINCT 'cluster_id', CAST(cluster_id AS VARCHAR), cluster_id FROM stations WHERE cluster_id IS NOT NULL
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY num NULLS FIRST, value COLLATE "binary") AS INTEGER) AS ordinal FROM v
"""


def selection_profile(stations: DataFrame) -> DataFrame:
    """Count, distinct cities and charger types (null counting once), Active count, mean position."""
    return stations.agg(
        F.count(F.lit(1)).alias("stations"),
        (F.count_distinct("city") + F.max(F.col("city").isNull().cast("int"))).alias("cities"),
        (F.count_distinct("charger_type") + F.max(F.col("charger_type").isNull().cast("int"))).alias("charger_types"),
        F.count_if(F.col("status") == "Active").alias("active_stations"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    ).select(
        "stations",
        F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        F.coalesce("charger_types", F.lit(0)).cast("long").alias("charger_types"),
        "active_stations", "mean_latitude", "mean_longitude",
    )


SELECTION_PROFILE_SQL = """
SELECT count(*) AS stations,
       CAST(coalesce(count(DISTINCT city) + max(CAST(city IS NULL AS INTEGER)), 0) AS BIGINT) AS cities,
       CAST(coalesce(count(DISTINCT charger_type) + max(CAST(charger_type IS NULL AS INTEGER)), 0) AS BIGINT) AS charger_types,
       count(*) FILTER (WHERE status = 'Active') AS active_stations,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM stations
"""

# ------------------------------------------------ stored-total reports


def _stored(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def charger_summary(stations: DataFrame) -> DataFrame:
    """Stored sessions, energy and revenue per charger type, with the session share."""
    g = stations.where(F.col("charger_type").isNotNull()).groupBy("charger_type").agg(
        F.sum(_stored("session_count")).cast("long").alias("sessions"),
        F.sum(F.coalesce("total_energy", F.lit(0.0))).alias("energy_kwh"),
        F.sum(F.coalesce("total_revenue", F.lit(0.0))).alias("revenue"),
    )
    total = F.sum("sessions").over(Window.partitionBy(F.lit(0)))
    return g.select("charger_type", "sessions", "energy_kwh", "revenue",
                    F.coalesce(F.try_divide(F.col("sessions") * F.lit(100.0), total), F.lit(0.0)).alias("session_share_pct"))


CHARGER_SUMMARY_SQL = """
WITH g AS (
  SELECT charger_type, CAST(sum(coalesce(session_count, 0)) AS BIGINT) AS sessions,
         sum(coalesce(total_energy, 0.0)) AS energy_kwh, sum(coalesce(total_revenue, 0.0)) AS revenue
  FROM stations WHERE charger_type IS NOT NULL GROUP BY charger_type
)
SELECT *, CASE WHEN sum(sessions) OVER () = 0 THEN 0.0 ELSE sessions * 100.0 / sum(sessions) OVER () END AS session_share_pct FROM g
"""


def fleet_rollup(stations: DataFrame) -> DataFrame:
    """Network totals and per-session means from the stored station totals alone."""
    t = stations.agg(
        F.coalesce(F.sum(_stored("session_count")), F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce(F.sum(F.coalesce("total_energy", F.lit(0.0))), F.lit(0.0)).alias("total_energy_kwh"),
        F.coalesce(F.sum(F.coalesce("total_revenue", F.lit(0.0))), F.lit(0.0)).alias("total_revenue"),
    )
    return t.select("*",
                    safe_ratio(F.col("total_energy_kwh"), F.col("total_sessions")).alias("energy_per_session"),
                    safe_ratio(F.col("total_revenue"), F.col("total_sessions")).alias("revenue_per_session"),
                    safe_ratio(F.col("total_revenue"), F.col("total_energy_kwh")).alias("revenue_per_kwh"))


FLEET_ROLLUP_SQL = """
WITH t AS (
  SELECT CAST(coalesce(sum(coalesce(session_count, 0)), 0) AS BIGINT) AS total_sessions,
         coalesce(sum(coalesce(total_energy, 0.0)), 0.0) AS total_energy_kwh,
         coalesce(sum(coalesce(total_revenue, 0.0)), 0.0) AS total_revenue
  FROM stations
)
SELECT *, CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_energy_kwh / total_sessions END AS energy_per_session,
       CASE WHEN total_sessions = 0 THEN 0.0 ELSE total_revenue / total_sessions END AS revenue_per_session,
       CASE WHEN total_energy_kwh = 0 THEN 0.0 ELSE total_revenue / total_energy_kwh END AS revenue_per_kwh
FROM t
"""


def _top(stations: DataFrame, value: str, n: int, keep: list[str], value_type: str = "double") -> DataFrame:
    v = F.coalesce(F.col(value), F.lit(0)).cast(value_type)
    ranked = stations.select(*keep, v.alias("_v")).orderBy(F.col("_v").desc(), F.col("station_id").asc()).limit(n)
    w = Window.orderBy(F.col("_v").desc(), F.col("station_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), *keep, F.col("_v").alias(value))


def top_stations_by_revenue(stations: DataFrame, n: int = 5) -> DataFrame:
    return _top(stations, "total_revenue", n, ["station_id", "name"])


def top_stations_by_energy(stations: DataFrame, n: int = 5) -> DataFrame:
    return _top(stations, "total_energy", n, ["station_id", "name"])


def _top_sql(value: str, n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce({value}, 0.0) DESC, station_id) AS INTEGER) AS rank,
       station_id, name, coalesce({value}, 0.0) AS {value}
FROM stations ORDER BY coalesce({value}, 0.0) DESC, station_id LIMIT {n}
"""


TOP_STATIONS_BY_REVENUE_SQL = _top_sql("total_revenue", 5)
TOP_STATIONS_BY_ENERGY_SQL = _top_sql("total_energy", 5)


def busiest_stations(stations: DataFrame, n: int = 200) -> DataFrame:
    """The n stations with the most stored sessions, with totals (nulls read as 0)."""
    top = _top(stations, "session_count", n, ["station_id", "name", "cluster_id", "charger_type", "total_energy", "total_revenue"], "long")
    return top.select("rank", "station_id", "name", "cluster_id", "charger_type", "session_count",
                      F.coalesce("total_energy", F.lit(0.0)).alias("total_energy"),
                      F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"))


BUSIEST_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY coalesce(session_count, 0) DESC, station_id) AS INTEGER) AS rank,
       station_id, name, cluster_id, charger_type, CAST(coalesce(session_count, 0) AS BIGINT) AS session_count,
       coalesce(total_energy, 0.0) AS total_energy, coalesce(total_revenue, 0.0) AS total_revenue
FROM stations ORDER BY coalesce(session_count, 0) DESC, station_id LIMIT 200
"""


def best_charger_type(stations: DataFrame) -> DataFrame:
    """The charger type with the most stored revenue; ties to the lowest name."""
    g = stations.where(F.col("charger_type").isNotNull()).groupBy("charger_type").agg(
        F.sum(F.coalesce("total_revenue", F.lit(0.0))).alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), F.col("charger_type").asc()).limit(1)


BEST_CHARGER_TYPE_SQL = """
SELECT charger_type, sum(coalesce(total_revenue, 0.0)) AS revenue FROM stations
WHERE charger_type IS NOT NULL GROUP BY charger_type ORDER BY revenue DESC, charger_type COLLATE "binary" LIMIT 1
"""

# ------------------------------------------------------ cluster reports


def cluster_averages(stations: DataFrame) -> DataFrame:
    """Mean stored totals per cluster label (null labels dropped; -1 kept)."""
    return stations.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg(_stored("session_count").cast("double")).alias("avg_session_count"),
        F.avg(F.coalesce("total_energy", F.lit(0.0))).alias("avg_total_energy"),
        F.avg(F.coalesce("total_revenue", F.lit(0.0))).alias("avg_total_revenue"),
    )


CLUSTER_AVERAGES_SQL = """
SELECT cluster_id, count(*) AS stations, avg(CAST(coalesce(session_count, 0) AS DOUBLE)) AS avg_session_count,
       avg(coalesce(total_energy, 0.0)) AS avg_total_energy, avg(coalesce(total_revenue, 0.0)) AS avg_total_revenue
FROM stations WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""


def cluster_charger_sessions(stations: DataFrame) -> DataFrame:
    """Stored sessions per (cluster, charger type) present in the selection."""
    return stations.where(F.col("cluster_id").isNotNull() & F.col("charger_type").isNotNull()) \
        .groupBy("cluster_id", "charger_type").agg(F.sum(_stored("session_count")).cast("long").alias("sessions"))


CLUSTER_CHARGER_SESSIONS_SQL = """
SELECT cluster_id, charger_type, CAST(sum(coalesce(session_count, 0)) AS BIGINT) AS sessions
FROM stations WHERE cluster_id IS NOT NULL AND charger_type IS NOT NULL GROUP BY cluster_id, charger_type
"""

# Metric name -> chart label for the long cluster report.
CLUSTER_METRIC_LABELS = [
    ("avg_session_count", "Avg Sessions"),
    ("avg_total_energy", "Avg Energy (kWh)"),
    ("avg_session_duration_min", "Avg Duration (min)"),
]


def cluster_metrics_long(averages: DataFrame) -> DataFrame:
    """Long (cluster_id, metric, label, value) rows; a metric with no values at all is dropped."""
    if "avg_session_duration_min" not in averages.columns:
        averages = averages.withColumn("avg_session_duration_min", F.lit(None).cast("double"))
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(lbl).alias("label"), F.col(m).cast("double").alias("value"))
        for m, lbl in CLUSTER_METRIC_LABELS
    ])
    long = averages.select(F.col("cluster_id").cast("string").alias("cluster_id"), F.explode(entries).alias("e")) \
        .select("cluster_id", "e.metric", "e.label", "e.value")
    has_values = F.count("value").over(Window.partitionBy("metric")) > 0
    return long.withColumn("_keep", (F.col("metric") != "avg_session_duration_min") | has_values) \
        .where("_keep").drop("_keep")


CLUSTER_METRICS_LONG_SQL = f"""
WITH a AS ({CLUSTER_AVERAGES_SQL})
SELECT CAST(cluster_id AS VARCHAR) AS cluster_id, 'avg_session_count' AS metric, 'Avg Sessions' AS label, avg_session_count AS value FROM a
UNION ALL
SELECT CAST(cluster_id AS VARCHAR), 'avg_total_energy', 'Avg Energy (kWh)', avg_total_energy FROM a
"""


def cluster_insights(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cluster: count, mean session count, energy and revenue, commonest charger type.

    ``features`` holds station_features rows, ``labels`` (station_id, cluster_id).
    """
    f = features.join(labels.select("station_id", "cluster_id"), "station_id").where(F.col("cluster_id").isNotNull())
    return f.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("station_count"),
        F.avg(F.col("total_sessions").cast("double")).alias("avg_sessions"),
        F.avg("total_energy").alias("avg_energy"),
        F.avg("total_revenue").alias("avg_revenue"),
        F.coalesce(F.mode("charger_type", True), F.lit("Unknown")).alias("common_charger"),
    )


CLUSTER_INSIGHTS_SQL = f"""
WITH f AS ({STATION_FEATURES_SQL}),
l AS (SELECT f.*, s.cluster_id FROM f JOIN stations s ON f.station_id = s.station_id WHERE s.cluster_id IS NOT NULL),
c AS (SELECT cluster_id, charger_type, count(*) AS n FROM l WHERE charger_type IS NOT NULL GROUP BY ALL),
m AS (SELECT cluster_id, arg_min(charger_type, (-n, charger_type)) AS common FROM c GROUP BY cluster_id)
SELECT l.cluster_id, count(*) AS station_count, avg(CAST(total_sessions AS DOUBLE)) AS avg_sessions,
       avg(total_energy) AS avg_energy, avg(total_revenue) AS avg_revenue,
       coalesce(any_value(m.common), 'Unknown') AS common_charger
FROM l LEFT JOIN m ON l.cluster_id = m.cluster_id GROUP BY l.cluster_id
"""


AUDIT_PARTS = 16


def session_billing_audit(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and calendar month: sessions, mispriced and clamped counts, billed and rated totals.

    One pass over the distinct sessions joined once to the station tariffs
    and charger types; ``session_rating`` and ``session_clamp`` rules apply
    per session, then a partial-then-final aggregate per (station, month).
    A session without a start time falls in a null month.
    """
    price, fee, _label = tariff_columns(F.col("usage_cost"))
    # The busiest station's sessions are spread over AUDIT_PARTS tasks; the small station table is repeated for each.
    attrs = stations.select("station_id", "charger_type", price.alias("_p"), fee.alias("_f"),
                            F.explode(F.sequence(F.lit(0), F.lit(AUDIT_PARTS - 1))).alias("_part"))
    s = distinct_sessions(sessions.select("session_id", "station_id", "energy_consumed_kwh", "duration_min", "cost",
                                          "session_date")) \
        .withColumn("_part", F.pmod(F.xxhash64("session_id"), F.lit(AUDIT_PARTS)).cast("int")) \
        .join(attrs, ["station_id", "_part"], "left")
    rated = round_half_up(F.col("energy_consumed_kwh").cast("decimal(20,4)") * F.col("_p").cast("decimal(20,10)")
                          + F.col("_f").cast("decimal(20,10)"))
    e, d = F.col("energy_consumed_kwh"), F.col("duration_min")
    clamped = F.coalesce(e != F.least(F.greatest(e, _bound(0)), _bound(1)), F.lit(False)) \
        | F.coalesce(d != F.least(F.greatest(d, _bound(2)), _bound(3)), F.lit(False))
    per = s.select("station_id", F.trunc(F.to_date("session_date"), "month").alias("month"), "cost",
                   rated.alias("rated"), clamped.alias("clamped"))
    g = per.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("rated").isNotNull() & F.col("cost").isNotNull() & (F.col("rated") != F.col("cost")))
        .alias("mispriced"),
        F.count_if("clamped").alias("clamped"),
        exact_sum("cost").alias("_b"),
        exact_sum("rated").alias("_r"),
    )
    return g.select("station_id", "month", "sessions", "mispriced", "clamped",
                    round_half_up(F.col("_b")).alias("billed_total"), round_half_up(F.col("_r")).alias("rated_total"))


SESSION_BILLING_AUDIT_SQL = f"""
WITH r AS ({SESSION_RATING_SQL}), c AS ({SESSION_CLAMP_SQL}),
j AS (SELECT r.station_id, CAST(date_trunc('month', c.session_date) AS DATE) AS month, r.billed_cost, r.rated_cost,
             r.cost_differs, c.was_clamped
      FROM r JOIN c ON r.session_id = c.session_id)
SELECT station_id, month, count(*) AS sessions, count(*) FILTER (WHERE cost_differs) AS mispriced,
       count(*) FILTER (WHERE was_clamped) AS clamped,
       CAST(round(coalesce(sum(CAST(billed_cost AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS billed_total,
       CAST(round(coalesce(sum(CAST(rated_cost AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS rated_total
FROM j GROUP BY station_id, month
"""


def station_duplicates(stations: DataFrame) -> DataFrame:
    """(station_id, original_station_id) for stations re-registered with another station's exact content.

    Stations are grouped by every column except station_id (nulls equal);
    in a group of several, each station other than the lowest id maps to
    that lowest id. The grouping is one shuffle on the content, with the
    group's lowest id found by a partial aggregate.
    """
    content = [c for c in stations.columns if c != "station_id"]
    firsts = stations.groupBy(*content).agg(F.min("station_id").alias("original_station_id"),
                                            F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    a, b = stations.alias("a"), firsts.alias("b")
    same = None
    for c in content:
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = eq if same is None else same & eq
    return a.join(b, same).where(F.col("a.station_id") != F.col("b.original_station_id")) \
        .select(F.col("a.station_id").alias("station_id"), F.col("b.original_station_id").alias("original_station_id"))


def _station_duplicates_sql() -> str:
    from chargegrid.schemas import STATIONS
    content = [c for c in STATIONS.fieldNames() if c != "station_id"]
    cols = ", ".join(content)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM g.{c}" for c in content)
    return f"""
WITH g AS (SELECT {cols}, min(station_id) AS original_station_id, count(*) AS n FROM stations GROUP BY ALL HAVING count(*) > 1)
SELECT s.station_id, g.original_station_id FROM stations s JOIN g ON {on}
WHERE s.station_id <> g.original_station_id
"""


STATION_DUPLICATES_SQL = _station_duplicates_sql()
