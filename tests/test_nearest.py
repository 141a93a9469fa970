"""The nearest search against brute force, on positions made up for the tests."""

import re

import numpy as np
from pyspark.sql import functions as F

from chargegrid.functions.geo import haversine_km, max_distance_to_box_km, min_distance_to_box_km


def _tables(spark):
    rng = np.random.default_rng(3)
    stations = np.r_[rng.normal([38, -122], 0.02, (400, 2)), rng.normal([37, -121], 0.2, (60, 2)), [[0.0, 0.0]] * 5, [[-122.0, 38.0]], rng.uniform([-90, -180], [90, 180], (20, 2))]
    asked = np.r_[rng.normal([38, -122], 0.05, (200, 2)), [[0.0, 0.0]] * 60, [[90.0, 0.0], [10.0, 179.99], [-122.0, 38.0]], rng.uniform([-90, -180], [90, 180], (40, 2))]
    return asked, stations, *[spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(rows)], schema) for rows, schema in (
        (asked, "request_id long, lat double, lon double"), (stations, "station_id long, latitude double, longitude double"))]


def test_bounds_are_close_in_every_direction(spark):
    boxes = spark.range(16).select((F.col("id") * 22.5).alias("turn")).select(
        (38 + 2 * F.sin(F.radians("turn"))).alias("lat"), (-122 + 2 * F.cos(F.radians("turn"))).alias("lon"))
    box = [F.lit(38.0), F.lit(-122.0), F.col("lat") - 0.01, F.col("lat") + 0.01, F.col("lon") - 0.01, F.col("lon") + 0.01]
    for lo, km, hi in boxes.select(min_distance_to_box_km(*box), haversine_km(*box[:2], "lat", "lon"), max_distance_to_box_km(*box)).collect():
        assert km - 3 < lo < km < hi < km + 3
