"""Query jobs: each reads the stored tables under ``data_dir`` and returns a DataFrame.

Every function here has the signature ``(spark, data_dir)`` plus keyword
parameters with the business defaults, and wires scans to operators. The
operators themselves live in ``chargegrid.operators`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.operators import kpis
from chargegrid.operators import recommend as rec
from chargegrid.operators import stations as st_ops
from chargegrid.session import run_dir
from chargegrid.sources import tables
from chargegrid.sources.snapshots import read_snapshot, write_snapshot


def _stations(spark, data_dir):
    return tables.station_scan(spark, data_dir)


def _sessions(spark, data_dir):
    return tables.session_scan(spark, data_dir)


# Scans

def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.station_scan(spark, data_dir)


def session_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.session_scan(spark, data_dir)


# KPIs

def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.network_summary(_stations(spark, data_dir), _sessions(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.status_breakdown(_stations(spark, data_dir))


def day_totals(spark: SparkSession, data_dir: str, day=kpis.DEFAULT_DAY) -> DataFrame:
    return kpis.day_totals(_sessions(spark, data_dir), day)


def trailing_week_metrics(spark: SparkSession, data_dir: str, as_of=kpis.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return kpis.trailing_week_metrics(_sessions(spark, data_dir), as_of, days)


def usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.usage_stats(_sessions(spark, data_dir))


def efficiency_kpis(spark: SparkSession, data_dir: str, period_days: float = 30) -> DataFrame:
    return kpis.efficiency_kpis(network_summary(spark, data_dir), period_days)


def kpi_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_advice(efficiency_kpis(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str, period_days: float = 30) -> DataFrame:
    return kpis.overview_kpis(_stations(spark, data_dir), _sessions(spark, data_dir), period_days)


def weekday_sessions(spark: SparkSession, data_dir: str, as_of=kpis.DEFAULT_DAY) -> DataFrame:
    return kpis.weekday_sessions(_sessions(spark, data_dir), as_of)


def latest_sessions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return kpis.latest_sessions(_sessions(spark, data_dir), n)


def energy_cost_fit(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return kpis.energy_cost_fit(_sessions(spark, data_dir), n)


def city_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.city_network_summary(_stations(spark, data_dir), _sessions(spark, data_dir))


# Stations and sessions



def tariff_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.tariff_normalize(_stations(spark, data_dir))


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.station_features(_stations(spark, data_dir), _sessions(spark, data_dir))


def session_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.session_rating(_sessions(spark, data_dir), _stations(spark, data_dir))


def session_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.session_clamp(_sessions(spark, data_dir), _stations(spark, data_dir))


def station_facet_filter(spark: SparkSession, data_dir: str, city=None, charger_type=None, status=None) -> DataFrame:
    return st_ops.station_facet_filter(_stations(spark, data_dir), city, charger_type, status)


def station_multi_filter(spark: SparkSession, data_dir: str, clusters=(), chargers=()) -> DataFrame:
    return st_ops.station_multi_filter(_stations(spark, data_dir), clusters, chargers)


def revenue_range_filter(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    return st_ops.revenue_range_filter(_stations(spark, data_dir), lo, hi)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.facet_values(_stations(spark, data_dir))


def selection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.selection_profile(_stations(spark, data_dir))


def charger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.charger_summary(_stations(spark, data_dir))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.fleet_rollup(_stations(spark, data_dir))


def top_stations_by_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return st_ops.top_stations_by_revenue(_stations(spark, data_dir), n)


def top_stations_by_energy(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return st_ops.top_stations_by_energy(_stations(spark, data_dir), n)


def busiest_stations(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return st_ops.busiest_stations(_stations(spark, data_dir), n)


def best_charger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.best_charger_type(_stations(spark, data_dir))


def cluster_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.cluster_averages(_stations(spark, data_dir))


def cluster_charger_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    selection = st_ops.station_multi_filter(_stations(spark, data_dir))
    return st_ops.cluster_charger_sessions(
        _stations(spark, data_dir).join(selection.select("station_id"), "station_id", "left_semi"))


def cluster_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.cluster_metrics_long(st_ops.cluster_averages(_stations(spark, data_dir)))


def cluster_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _stations(spark, data_dir)
    features = st_ops.station_features(stations, _sessions(spark, data_dir))
    return st_ops.cluster_insights(features, stations.select("station_id", "cluster_id"))


# Recommendation



def _requests(spark, data_dir):
    return tables.request_scan(spark, data_dir)


def _legs(spark, data_dir):
    return tables.road_leg_scan(spark, data_dir)


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.request_validate(_requests(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.nearest_stations(_requests(spark, data_dir), _stations(spark, data_dir), k)


def pair_distance_eta(spark: SparkSession, data_dir: str, speed_kmph: float = rec.DEFAULT_SPEED_KMPH) -> DataFrame:
    return rec.pair_distance_eta(_legs(spark, data_dir), _requests(spark, data_dir), _stations(spark, data_dir), speed_kmph)


def reachable_filter(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.reachable_filter(_requests(spark, data_dir), _stations(spark, data_dir), k)


def road_leg_override(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.road_leg_override(_requests(spark, data_dir), _stations(spark, data_dir), _legs(spark, data_dir), k)


def composite_score(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.composite_score(_requests(spark, data_dir), _stations(spark, data_dir), _legs(spark, data_dir), k)


def prediction_adjusted_score(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.prediction_adjusted_score(_requests(spark, data_dir), _stations(spark, data_dir), _legs(spark, data_dir),
                                         tables.prediction_scan(spark, data_dir), k)


def minmax_score(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.minmax_score(_requests(spark, data_dir), _stations(spark, data_dir), k)


def best_station(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.best_station(_requests(spark, data_dir), _stations(spark, data_dir), _legs(spark, data_dir), k)


def run_candidate_conform(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write conformed ``candidates`` and the requests ``rejected`` for having none, with the reason."""
    rows, rejected = rec.candidate_conform(requests)
    write_snapshot(rejected, out_dir, "rejected")
    return read_snapshot(spark, write_snapshot(rows, out_dir, "candidates"))


def candidate_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_candidate_conform(spark, _requests(spark, data_dir), run_dir(spark, "candidate_conform"))


def nearby_alternatives(spark: SparkSession, data_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    return rec.nearby_alternatives(_requests(spark, data_dir), _stations(spark, data_dir), _legs(spark, data_dir), k=k)


def session_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.session_billing_audit(_sessions(spark, data_dir), _stations(spark, data_dir))


def station_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return st_ops.station_duplicates(_stations(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drivers cannot reach any station on their charge."""
    return rec.coverage_gaps(_requests(spark, data_dir), _stations(spark, data_dir))
