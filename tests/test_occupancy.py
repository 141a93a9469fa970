"""Station occupancy and hourly load on hand-worked sessions; all rows are made up for the tests."""

from datetime import datetime as at

import pytest

from chargegrid.operators import occupancy

STATIONS = "station_id long, charger_type string"
SESSIONS = "session_id long, station_id long, energy_consumed_kwh double, duration_min double, cost double, session_date timestamp_ntz"


@pytest.fixture
def network(spark):
    day = [(1, 1, 10.0, 30.0, 1.0, at(2024, 5, 1, 10, 0)), (2, 1, 10.0, 30.0, 1.0, at(2024, 5, 1, 10, 20)),
           (3, 1, 10.0, 20.0, 1.0, at(2024, 5, 1, 10, 50)), (4, 1, 10.0, None, 1.0, at(2024, 5, 1, 10, 25)), (5, 1, 10.0, 30.0, 1.0, None)]
    night = [(6, 2, 60.0, 60.0, 1.0, at(2024, 5, 1, 23, 45)), (7, 2, None, 30.0, 1.0, at(2024, 5, 1, 23, 50)), (8, 2, 8.0, 15.0, 1.0, at(2024, 5, 2, 0, 45))]
    return (spark.createDataFrame([(1, "CCS"), (2, "CCS"), (3, None)], STATIONS), spark.createDataFrame(day + night, SESSIONS))


def test_occupancy_counts_overlaps_once_and_finds_the_first_peak(network):
    got = {r[0]: tuple(r)[1:] for r in occupancy.station_occupancy(*network).collect()}
    assert got == {1: (3, 70.0, 2, at(2024, 5, 1, 10, 20)), 2: (3, 75.0, 2, at(2024, 5, 1, 23, 50)), 3: (0, 0.0, 0, None)}


def test_hourly_load_spreads_energy_over_the_hours_in_use(network):
    got = {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in occupancy.station_hourly_load(*network).collect()}
    assert got == {(1, at(2024, 5, 1, 10)): (3, 25.0), (1, at(2024, 5, 1, 11)): (1, 5.0),
                   (2, at(2024, 5, 1, 23)): (2, 15.0), (2, at(2024, 5, 2, 0)): (3, 53.0)}
