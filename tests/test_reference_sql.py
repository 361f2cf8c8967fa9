"""Every query that has reference SQL returns exactly what the SQL states, on two data sets."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from mobilake.queries import layers, profiles
from tests.compare import assert_same, duck


# Which of several trips tying on the highest fare is kept is left open; these results depend on
# it, so they are exact only where tied trips are true copies, as in the scaled tables.
TIE_DEPENDENT = [
    (layers.valid_trips, layers.VALID_TRIPS_SQL, False),
    (profiles.trip_status_breakdown, profiles.TRIP_STATUS_BREAKDOWN_SQL, False),
]


@pytest.mark.parametrize("query, sql, ordered", TIE_DEPENDENT, ids=[c[0].__name__ for c in TIE_DEPENDENT])
def test_tie_dependent_query_matches_reference_sql(spark, medium, query, sql, ordered):
    assert_same(query(spark, medium), duck(medium, sql), ordered=ordered)


def test_tie_dependent_counts_hold_on_odd_rows(spark, data_root):
    """Whatever row wins a tie, the number of Silver trips and of quarantined trips is fixed."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    got = {r["dq_status"]: r["trips"] for r in profiles.trip_status_breakdown(spark, folder).collect()}
    want = duck(folder, profiles.TRIP_STATUS_BREAKDOWN_SQL)
    want = dict(zip(want["dq_status"], want["trips"]))
    assert sum(got.values()) == sum(want.values())
    assert got.get("FAIL", 0) == want.get("FAIL", 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_bronze_weather_load_matches_reference_sql(spark, data_root, dataset):
    """Bronze weather apart from its load time, which no statement can know."""
    folder = f"{data_root}/{dataset}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    got = layers.bronze_weather_load(spark, folder).drop("ingestion_timestamp")
    assert_same(got, duck(folder, layers.BRONZE_WEATHER_LOAD_SQL))
