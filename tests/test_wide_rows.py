"""Wide trip rows are only shuffled where they must be."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import dedup, merge
from mobilake.queries import layers

AT = dt.datetime(2026, 6, 1)


def shuffles(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_keys_compete(spark):
    """Made-up rows: single keys, a repeated one, and a repeated one with a NULL."""
    rows = [(1, None, 5.0, "a"), (None, 1, 5.0, "b"), (2, 2, 1.0, "c"), (2, 2, 3.0, "d"), (3, None, None, "e"), (3, None, 0.0, "f")]
    df = spark.createDataFrame(rows, "j int, k int, fare double, v string")
    got = dedup.keep_best_of_few(df, ["j", "k"], ["fare"])
    assert sorted(r.v for r in got.collect()) == ["a", "b", "d", "f"]
    assert "LeftAnti" in shuffles(got)


def test_rows_are_prepared_after_single_keys_are_set_aside(spark):
    """Made-up rows: the key that repeats only does so once prepared."""
    df = spark.createDataFrame([(1, 5.0, "a"), (-1, 7.0, "b"), (2, 1.0, "c")], "k int, fare double, v string")
    prepare = lambda rows: rows.withColumns({"k": F.abs("k"), "v": F.concat("v", F.lit(" ready"))})
    got = dedup.keep_best_of_few(df, ["k"], ["fare"], prepare=prepare, hashed=[F.abs("k")])
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "b ready"), (2, "c ready")]
    assert " ready" not in shuffles(got).split("LeftSemi")[-1], "single rows are not prepared to be dropped"


def test_kept_rows_by_every_way(spark, monkeypatch):
    """Few source keys, few keys of the target alone, and many of both give the same rows."""
    target = spark.createDataFrame([(1, 1), (2, None), (None, 3), (4, 4)], "j int, k int")
    source = spark.createDataFrame([(1, 1), (None, 3), (9, 9)], "j int, k int")
    for limit in (10, 2, -1):
        monkeypatch.setattr(merge, "BROADCAST_MAX_ROWS", limit)
        small = merge.broadcast_if_small
        monkeypatch.setattr(merge, "broadcast_if_small", lambda df, limit=limit, small=small: small(df, limit))
        assert {tuple(r) for r in merge.kept_rows(target, source, ["j", "k"]).collect()} == {(2, None), (4, 4)}


def test_a_late_trip_rewrites_its_date_only(spark, tmp_path):
    """Made-up trips of two days in March; the second day's fare is corrected."""
    from mobilake.plans import trips

    table = trips.silver_table(str(tmp_path))
    trip = lambda day, fare: {"lpep_pickup_datetime": dt.datetime(2026, 3, day), "fare_amount": fare, "source_file": "f", "ingestion_time": AT}
    bronze = lambda *r: spark.createDataFrame(list(r), schemas.BRONZE_TRIPS)
    trips.build_silver(table, bronze(trip(1, 5.0), trip(2, 5.0)), AT, AT)
    before = set(table.files(spark))
    trips.build_silver_increment(table, bronze(trip(2, 6.0)), AT, AT)
    assert len(before & set(table.files(spark))) == 1
    assert sorted(r.fare_amount for r in table.read(spark).collect()) == [5.0, 6.0]


@pytest.mark.parametrize("query", [layers.quarantined_trips, layers.unclassified_trips, layers.valid_trips])
def test_views_of_silver_sort_no_single_trips(spark, small, query):
    assert "LeftAnti" in shuffles(query(spark, small))


def test_tables_compare_by_sums_of_groups(spark):
    """Made-up tables: the order of rows doesn't matter, how often each occurs and NULLs do."""
    table = lambda *rows: spark.createDataFrame(list(rows), "k int, v string")
    a = table((1, "a"), (1, "a"), (2, None))
    for b, equal in [(table((2, None), (1, "a"), (1, "a")), True), (table((1, "a"), (2, None), (2, None)), False), (table((1, "a"), (1, "a")), False), (table(), False)]:
        got = merge.compare_tables(a, b)
        assert tuple(got.first()) == (3, b.count(), equal)
    assert all(keys.count(",") == 1 for keys in re.findall(r"hashpartitioning\(([^)]*)\)", shuffles(got))), "only groups are shuffled"


def test_fact_takes_in_only_the_trips_of_the_latest_fold(spark, small, tmp_path, monkeypatch):
    """Made-up trips of one day in two monthly files: the second month leaves the first one's trip alone."""
    from mobilake.plans import trips
    from mobilake.plans.pipeline import Landing, Warehouse

    wh, taken, build = Warehouse(str(tmp_path)), [], trips.build_fact
    monkeypatch.setattr(trips, "build_fact", lambda table, valid, *a, **k: (taken.append(valid.count()), build(table, valid, *a, **k)))
    wh.load_weather(Landing(spark, small), AT)
    wh.build_silver_weather(spark, AT)
    for i, month in enumerate(["2026-03", "2026-04"]):
        at = AT + dt.timedelta(hours=i)
        row = {"vendor_id": i, "lpep_pickup_datetime": dt.datetime(2026, 3, 31), "lpep_dropoff_datetime": dt.datetime(2026, 3, 31, 1),
               "pu_location_id": 7, "do_location_id": 7, "source_file": f"green_tripdata_{month}.parquet", "ingestion_time": at}
        wh.bronze_trips.append(spark.createDataFrame([row], schemas.BRONZE_TRIPS))
        wh.build_silver_trips(spark, AT, at, month)
        wh.build_gold(spark, at, increment=True)
    assert taken == [1, 1] and wh.fact.read(spark).count() == 2


def test_metrics_match_only_groups_that_differ(spark, monkeypatch):
    """Made-up rows: one deleted, one inserted, one updated, one unchanged, whether they share a group or not."""
    before = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, v string")
    for groups in (1, 4096):
        monkeypatch.setattr(merge, "GROUPS", groups)
        assert tuple(merge.merge_metrics(before, after, ["k"]).first()) == (1, 1, 1, 1)
        assert tuple(merge.merge_metrics(before, before, ["k"]).first()) == (0, 0, 0, 3)
