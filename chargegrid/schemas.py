"""Declared schemas of the stored tables and of the job inputs."""

from __future__ import annotations

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("charger_type", T.StringType()),
    T.StructField("usage_cost", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("session_count", T.LongType()),
    T.StructField("total_energy", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("traffic_score", T.DoubleType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("energy_consumed_kwh", T.DoubleType()),
    T.StructField("duration_min", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("session_date", T.TimestampNTZType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("battery_capacity", T.DoubleType()),
    T.StructField("preferred_charger", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CANDIDATE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("usage_cost", T.DoubleType()),
    T.StructField("traffic_score", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("current_soc", T.DoubleType()),
    T.StructField("km_per_soc_percent", T.DoubleType()),
    T.StructField("candidate_stations", T.ArrayType(CANDIDATE)),
])

ROAD_LEGS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("duration_sec", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("load_prediction", T.DoubleType()),
    T.StructField("price_prediction", T.DoubleType()),
])

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LONLAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

BOUNDARIES = T.StructType([
    T.StructField("boundary_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("cdtfa_city", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(XY))),
])

# Table name -> declared schema, for scans and audits.
TABLES = {
    "stations": STATIONS,
    "charging_sessions": SESSIONS,
    "users": USERS,
    "route_requests": REQUESTS,
    "road_legs": ROAD_LEGS,
    "pair_predictions": PREDICTIONS,
    "city_boundaries": BOUNDARIES,
}

# The 15 declared station columns (traffic_score is an optional extra input).
STATION_CORE_COLUMNS = [f.name for f in STATIONS.fields if f.name != "traffic_score"]
