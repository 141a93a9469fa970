"""Jobs whose result SQL cannot state: checked against brute force, round trips and stated laws."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from chargegrid import oracle
from chargegrid.functions.geo import CALIFORNIA_ALBERS, point_in_rings_py
from chargegrid.plans import geography, jobs, pages
from chargegrid.sources import tables


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_reprojection_matches_scalar_inverse(spark, small_dir):
    got = {(r["boundary_id"], r["part"]): r["rings"] for r in _rows(geography.boundary_reproject(spark, small_dir))}
    raw = oracle.duckdb_rows("SELECT boundary_id, part, rings FROM city_boundaries", small_dir)
    worst = 0.0
    for rec in raw.itertuples():
        if rec.rings is None:
            continue
        for ring_in, ring_out in zip(rec.rings, got[(rec.boundary_id, rec.part)]):
            for p, q in zip(ring_in, ring_out):
                lon, lat = CALIFORNIA_ALBERS.inverse(p["x"], p["y"])
                worst = max(worst, abs(lon - q["lon"]), abs(lat - q["lat"]))
    assert worst < 1e-9


def test_anchors_lie_inside_their_polygons(spark, small_dir):
    rings = {(r["boundary_id"], r["part"]): [[(p["lon"], p["lat"]) for p in ring] for ring in r["rings"]]
             for r in _rows(geography.boundary_reproject(spark, small_dir)) if r["rings"]}
    for r in _rows(geography.boundary_extent(spark, small_dir)):
        key = (r["boundary_id"], r["part"])
        if key in rings:
            assert point_in_rings_py(rings[key], r["anchor_lon"], r["anchor_lat"]), key
            outer = rings[key][0]
            assert r["min_lon"] == min(p[0] for p in outer) and r["max_lat"] == max(p[1] for p in outer)


def test_geotag_combines_name_match_and_containment(spark, small_dir):
    tags = {r["station_id"]: r for r in _rows(geography.station_geotag(spark, small_dir))}
    names = {r["city"]: r for r in _rows(geography.boundary_name_match(spark, small_dir))}
    points = {r["station_id"]: r["boundary_id"] for r in _rows(geography.point_in_boundary(spark, small_dir))}
    for st in _rows(tables.station_scan(spark, small_dir)):
        t = tags[st["station_id"]]
        m = names.get(st["city"])
        assert t["name_boundary_id"] == (m["boundary_id"] if m else None)
        assert t["match_kind"] == (m["match_kind"] if m else "none")
        assert t["point_boundary_id"] == points[st["station_id"]]
        both = t["name_boundary_id"] is not None and t["point_boundary_id"] is not None
        assert t["agrees"] == (t["name_boundary_id"] == t["point_boundary_id"] if both else None)


def test_usage_page_repeats_its_sections(spark, small_dir):
    page = pd.DataFrame(_rows(pages.usage_page_job(spark, small_dir)))
    roll = jobs.fleet_rollup(spark, small_dir).first()
    got = page[page.section == "fleet_rollup"].set_index("metric")["value"]
    assert got["total_revenue"] == pytest.approx(roll.total_revenue)
    top = [r.station_id for r in jobs.top_stations_by_revenue(spark, small_dir).collect()]
    assert page[page.section == "top_by_revenue"].sort_values("rank")["key"].astype(int).tolist() == top
    assert set(page.section) == {"fleet_rollup", "charger_summary", "top_by_revenue", "top_by_energy",
                                 "best_charger_type", "energy_cost_fit"}


def test_cluster_page_repeats_its_sections(spark, small_dir):
    page = pd.DataFrame(_rows(pages.cluster_page_job(spark, small_dir)))
    avg = {str(r.cluster_id): r.avg_total_revenue for r in jobs.cluster_averages(spark, small_dir).collect()}
    got = page[(page.section == "cluster_averages") & (page.metric == "avg_total_revenue")].set_index("key")["value"]
    assert got.to_dict() == pytest.approx(avg)
    assert (page[page.section == "busiest_stations"]["rank"].dropna() >= 1).all()
