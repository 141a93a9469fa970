"""Report and model store jobs: save under a UTC run stamp, reload the latest, use what was reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import forecast as fc
from chargegrid.operators import kpis
from chargegrid.operators import stations as st_ops
from chargegrid.operators import timeseries as ts
from chargegrid.plans.forecasting import store_root
from chargegrid.sources import store, tables


def report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save network metrics, cluster insights (stored labels) and a seasonal-naive weekly forecast
    under one run stamp; reload the latest run of each and list what was reloaded."""
    stations, sessions = tables.station_scan(spark, data_dir), tables.session_scan(spark, data_dir)
    root = store_root(spark, data_dir)
    run_id = store.utc_run_id()
    features = st_ops.station_features(stations, sessions)
    daily = ts.station_daily(sessions)
    dense = ts.daily_gap_fill(daily.join(ts.forecast_eligible(daily).select("station_id"), "station_id", "left_semi"))
    reports = {
        "metrics": kpis.network_summary(stations, sessions),
        "cluster_insights": st_ops.cluster_insights(features, stations.select("station_id", "cluster_id")),
        "weekly_forecast": fc.weekly_forecast(fc.seasonal_naive_forecast(dense)),
    }
    for name, df in reports.items():
        store.save_report(df, root, name, run_id)
    loaded = [store.load_report(spark, root, name).agg(F.count(F.lit(1)).alias("n_rows"), F.max("run_id").alias("run_id"))
              .select(F.lit(name).alias("report"), "run_id", "n_rows") for name in reports]
    out = loaded[0]
    for p in loaded[1:]:
        out = out.unionByName(p)
    return out


def model_store(spark: SparkSession, data_dir: str, n_trees: int = fc.N_TREES) -> DataFrame:
    """Save the forecast models with their feature list, reload the latest and score the holdout with them."""
    sessions = tables.session_scan(spark, data_dir)
    root = store_root(spark, data_dir)
    feats = ts.forecast_features(sessions)
    if store.load_forecast_models(spark, root, fc.MODEL_SCHEMA) is None:
        store.save_forecast_models(fc.fit_models(feats, n_trees), root)
    models = store.load_forecast_models(spark, root, fc.MODEL_SCHEMA)
    scored = fc.predict_holdout(feats, models).groupBy("station_id", "target").agg(
        F.count(F.lit(1)).alias("n_scored"))
    return models.select("station_id", "target", "features", "n_trees", F.size("value").alias("n_nodes")) \
        .join(scored, ["station_id", "target"], "left")
