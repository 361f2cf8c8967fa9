"""Loads and upserts: reruns change nothing, first writes win, upserts replace and never delete."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import merge
from mobilake.plans import trips, weather, zones
from mobilake.plans.pipeline import DEFAULT_AS_OF, MONTHS, Landing, Warehouse, backfill, monthly_refresh
from mobilake.plans.weather import window_with
from mobilake.queries import layers
from mobilake.session import shared_dir
from mobilake.sources import landing

AT = dt.datetime(2026, 7, 2, 12, 0, 0)


@pytest.fixture
def wh(spark):
    return Warehouse(f"{shared_dir(spark)}/wh-{uuid.uuid4().hex[:8]}")


def test_trip_month_loads_once(spark, small, wh):
    land = Landing(spark, small)
    wh.load_trips(land, "2026-03", AT)
    first = wh.bronze_trips.read(spark).count()
    wh.load_trips(land, "2026-03", AT)
    assert wh.bronze_trips.read(spark).count() == first
    expected = land.trips.filter(F.col("source_file").contains("green_tripdata_2026-03")).count()
    assert first == expected


def test_bronze_trips_keep_every_landed_row_typed(spark, small, wh):
    land = Landing(spark, small)
    for ym in MONTHS:
        wh.load_trips(land, ym, AT)
    bronze = wh.bronze_trips.read(spark)
    assert bronze.count() == land.trips.count()
    assert bronze.schema == schemas.BRONZE_TRIPS
    truncated = land.trips.select(F.col("RatecodeID").cast("int").alias("r")).exceptAll(bronze.select(F.col("ratecode_id").alias("r")))
    assert truncated.count() == 0


def test_zone_load_inserts_only_new_ids(spark, small, wh):
    land = Landing(spark, small)
    wh.load_zones(land, AT)
    n = wh.bronze_zones.read(spark).count()
    assert n == land.zones.count()
    wh.load_zones(land, AT)
    assert wh.bronze_zones.read(spark).count() == n
    assert wh.bronze_zones.read(spark).filter(F.col("source_file").contains("/")).count() == 0


def test_weather_load_first_file_wins_and_reload_adds_nothing(spark, small, wh):
    land = Landing(spark, small)
    wh.load_weather(land, AT)
    table = wh.bronze_weather.read(spark)
    n = table.count()
    assert n == land.weather.select("date").distinct().count()
    wh.load_weather(land, AT)
    assert wh.bronze_weather.read(spark).count() == n
    # The first April hour is also in the March file; March loads first and wins.
    first_april = table.filter(F.col("date") == "2026-04-01T00:00:00Z").select("source_file_month").collect()
    assert [r[0] for r in first_april] == ["weather_march_2026.csv"]


def test_weather_within_file_winner_is_order_independent(spark):
    rows = [("2026-03-01T00:00:00Z", str(t), *["1"] * 8, "2026-03", "40.7", "-74.0", "s", "weather_march_2026.csv") for t in (1, 2, 3)]
    df = spark.createDataFrame(rows, schemas.LANDED_WEATHER)
    a = weather.bronze_rows(df, AT).collect()
    b = weather.bronze_rows(df.orderBy(F.desc("temperature_2m")), AT).collect()
    assert len(a) == 1 and a[0]["temperature_2m"] == b[0]["temperature_2m"]


def test_silver_rerun_is_idempotent(spark, small, wh):
    land = Landing(spark, small)
    for ym in MONTHS:
        wh.load_trips(land, ym, AT)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, AT)
    before = wh.silver_trips.read(spark)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, AT + dt.timedelta(hours=1))
    m = merge.merge_metrics(before, wh.silver_trips.read(spark), schemas.TRIP_KEY, ignore=["silver_at"]).first()
    assert (m["inserted"], m["updated"], m["deleted"]) == (0, 0, 0)
    assert m["unchanged"] == before.count()


def test_upsert_replaces_matches_and_never_deletes(spark, wh):
    table = merge.Table(f"{wh.root}/t", schemas.struct(("k", schemas.I), ("v", schemas.S)))
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string"))
    merge.upsert(table, spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k int, v string"), ["k"], null_safe=True)
    assert sorted(table.read(spark).collect(), key=str) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=str)


def test_upsert_rejects_repeated_source_keys(spark, wh):
    table = merge.Table(f"{wh.root}/t", schemas.struct(("k", schemas.I), ("v", schemas.S)))
    with pytest.raises(ValueError):
        merge.upsert(table, spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), ["k"])


def test_fact_upsert_keeps_created_at(spark, small, wh):
    land = Landing(spark, small)
    for ym in MONTHS:
        wh.load_trips(land, ym, AT)
    wh.load_weather(land, AT)
    wh.load_zones(land, AT)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, AT)
    wh.build_silver_zones(spark, AT)
    wh.build_silver_weather(spark, AT)
    wh.build_gold(spark, AT)
    later = AT + dt.timedelta(days=1)
    valid = trips.valid_trips(wh.silver_trips.read(spark))
    trips.build_fact(wh.fact, valid, wh.dim_weather.read(spark).select("weather_key"), later)
    fact = wh.fact.read(spark)
    assert fact.count() == valid.count()
    assert fact.filter(F.col("created_at") != F.lit(AT)).count() == 0
    assert fact.select("trip_key").distinct().count() == fact.count()


def test_month_by_month_equals_all_at_once(spark, small):
    land = Landing(spark, small)
    root = f"{shared_dir(spark)}/bf-{uuid.uuid4().hex[:8]}"
    monthly = backfill(spark, land, Warehouse(f"{root}/monthly"), at=AT)
    whole = Warehouse(f"{root}/whole")
    for ym in MONTHS:
        whole.load_trips(land, ym, AT)
    whole.load_zones(land, AT)
    whole.load_weather(land, AT)
    whole.build_silver_trips(spark, DEFAULT_AS_OF, AT)
    whole.build_silver_zones(spark, AT)
    whole.build_silver_weather(spark, AT)
    whole.build_gold(spark, AT)
    stamps = {"ingestion_time", "ingestion_timestamp", "silver_at", "created_at"}
    for name in ["silver_trips", "fact", "dim_date", "dim_weather", "dim_zone"]:
        a, b = getattr(monthly, name).read(spark), getattr(whole, name).read(spark)
        cols = [c for c in a.columns if c not in stamps]
        assert a.select(cols).exceptAll(b.select(cols)).count() == 0, name
        assert b.select(cols).exceptAll(a.select(cols)).count() == 0, name


def test_calendar_guard(spark):
    start = dt.date(2000, 1, 1)
    ok = spark.createDataFrame([(start, start + dt.timedelta(days=18261), 18262)], "start_date date, end_date date, span_days int")
    assert weather.guard_span(ok) == (start, start + dt.timedelta(days=18261))
    bad = spark.createDataFrame([(start, start + dt.timedelta(days=18262), 18263)], "start_date date, end_date date, span_days int")
    with pytest.raises(ValueError):
        weather.guard_span(bad)


def test_calendar_columns(spark):
    cal = {r["full_date"]: r for r in weather.calendar(spark, dt.date(2026, 3, 1), dt.date(2026, 3, 7)).collect()}
    sunday = cal[dt.date(2026, 3, 1)]
    assert (sunday["date_key"], sunday["month_name"], sunday["day_name"], sunday["day_of_week"], sunday["is_weekend"]) == (
        20260301, "Mar", "Sun", 1, True)
    assert cal[dt.date(2026, 3, 4)]["is_weekend"] is False
    assert len(cal) == 7


def test_zone_dimension_folds_unknown_labels(spark):
    silver = spark.createDataFrame(
        [(264, "Unknown", "NV", "N/A", "f", AT, AT), (265, "N/A", "", "N/A", "f", AT, AT), (7, "Queens", "Astoria", "Boro Zone", "f", AT, AT),
         (8, None, "x", "", "f", AT, AT)], schemas.SILVER_ZONES)
    dim = {r["location_id"]: r for r in zones.dim_rows(silver).collect()}
    assert dim[265]["borough"] == "Unknown" and dim[265]["service_zone"] == "Unknown"
    assert dim[7]["borough"] == "Queens" and dim[8]["borough"] is None and dim[8]["service_zone"] == "Unknown"


def test_incremental_months_with_own_stamps_equal_one_load(spark, small):
    """Each month folds only its own trips into Silver and the fact, stamped with its own time."""
    land = Landing(spark, small)
    root = f"{shared_dir(spark)}/inc-{uuid.uuid4().hex[:8]}"
    monthly = Warehouse(f"{root}/monthly")
    for i, ym in enumerate(MONTHS):
        stamp = AT + dt.timedelta(hours=i)
        monthly.load_trips(land, ym, stamp)
        monthly.load_zones(land, stamp)
        monthly.load_weather(land, stamp)
        monthly.build_silver_trips(spark, DEFAULT_AS_OF, stamp, year_month=ym)
        monthly.build_silver_zones(spark, stamp)
        monthly.build_silver_weather(spark, stamp)
        monthly.build_gold(spark, stamp, increment=True)
    whole = Warehouse(f"{root}/whole")
    for ym in MONTHS:
        whole.load_trips(land, ym, AT)
    whole.load_zones(land, AT)
    whole.load_weather(land, AT)
    whole.build_silver_trips(spark, DEFAULT_AS_OF, AT)
    whole.build_silver_zones(spark, AT)
    whole.build_silver_weather(spark, AT)
    whole.build_gold(spark, AT)
    stamps = ["ingestion_time", "ingestion_timestamp", "silver_at", "created_at"]
    for name in ["silver_trips", "fact", "dim_date"]:
        cmp = merge.compare_tables(getattr(monthly, name).read(spark), getattr(whole, name).read(spark), ignore=stamps).first()
        assert cmp["equal"] and cmp["rows_a"] == cmp["rows_b"], name
    created = {r[0] for r in monthly.fact.read(spark).select("created_at").distinct().collect()}
    assert len(created) > 1, "each month's trips keep the time they first reached the fact"


def test_second_month_passes_load_fidelity(spark, small, tmp_path):
    land, wh = Landing(spark, small), Warehouse(str(tmp_path))
    for month in MONTHS[:2]:
        monthly_refresh(spark, land, wh, month, as_of=DEFAULT_AS_OF, enforce=False)
    wrong = wh.dq_results.read(spark).filter("check_name = 'row_count_matches_source' or check_name like 'no_nulls_added_%'").filter("failed_rows > 0")
    assert wrong.count() == 0


def test_window_takes_in_the_loaded_month():
    assert window_with("2026-12") == ("2026-03-01 00:00:00", "2027-01-02 00:00:00")
    assert window_with("2026-05") == weather.LOAD_WINDOW
    assert window_with("2026-01")[0] == "2026-01-01 00:00:00"


def test_last_evening_of_a_month_gets_weather_that_lands_later(spark, wh):
    """A made-up pickup on 30 June at 21:00 in New York, which is 1 July 01:00 UTC."""
    pickup, later = dt.datetime(2026, 6, 30, 21), AT + dt.timedelta(days=1)
    trip = {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": pickup, "dq_status": "PASS", "silver_at": AT}
    wh.silver_trips.replace(spark.createDataFrame([trip], schemas.SILVER_TRIPS))
    for at, hour in ((AT, "2026-06-30T12:00:00Z"), (later, "2026-07-01T01:00:00Z")):
        wh.bronze_weather.append(spark.createDataFrame([{"date": hour, "ingestion_timestamp": at}], schemas.BRONZE_WEATHER))
        wh.build_silver_weather(spark, at, "2026-06")
        wh.build_gold(spark, at, increment=True)
        [row] = wh.fact.read(spark).collect()
        assert (row.weather_key is not None, row.created_at) == (at == later, AT)


def test_interrupted_load_is_done_again(spark, small, wh):
    land = Landing(spark, small)
    for month in MONTHS[:2]:
        wh.load_trips(land, month, AT)
    loaded = wh.bronze_trips.read(spark).count()
    april = wh.bronze_trips.commits(spark)[-1]
    stopped = merge.Table(f"{wh.root}/stopped", schemas.BRONZE_TRIPS)
    for name in wh.bronze_trips.commits(spark):
        rows = spark.read.schema(schemas.BRONZE_TRIPS).parquet(f"{wh.bronze_trips.path}/{name}")
        # A write that stops half-way leaves some rows and no marker.
        marker = "false" if name == april else "true"
        rows.limit(100 if name == april else 10**9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marker).parquet(f"{stopped.path}/{name}")
    assert stopped.commits(spark) == wh.bronze_trips.commits(spark)[:1]
    trips.load_month(stopped, land.trips, MONTHS[1], AT)
    assert stopped.read(spark).count() == loaded


def test_upsert_rewrites_only_the_parts_it_touches(spark, wh):
    table = merge.Table(f"{wh.root}/t", schemas.struct(("month", schemas.S), ("k", schemas.I), ("v", schemas.S)), split_by="month")
    rows = lambda *r: spark.createDataFrame(list(r), "month string, k int, v string")
    merge.upsert(table, rows(("a", 1, "x"), ("b", 2, "x"), (None, 3, "x")), ["month", "k"])
    before, old = table.files(spark), table.read(spark)
    merge.upsert(table, rows(("b", 2, "y"), ("b", 4, "y"), (None, 3, "y"), ("c", 5, "y")), ["month", "k"])
    assert set(table.files(spark, ["a"])) == set(table.files(spark)) & set(before)
    assert sorted(table.read(spark).collect(), key=str) == sorted([("a", 1, "x"), ("b", 2, "y"), ("b", 4, "y"), (None, 3, "y"), ("c", 5, "y")], key=str)
    assert old.count() == 3 and old.filter("v = 'x'").count() == 3


def test_delivered_month_folds_in_as_a_rebuild_would(spark, small, wh):
    """The increment, and the same month folded in once more, against one build from all rows."""
    delivered = landing.landed_trips(spark, f"{small}/trip_delivery.parquet")
    _, grown = layers.built_fact(spark, small, "fold")
    created = grown.fact.read(spark).agg(F.max("created_at")).first()[0]
    before, old_rows = grown.silver_trips.read(spark), grown.fact.read(spark).select("trip_key", "created_at")
    changed = layers.fold_month(grown, delivered, "2026-06")
    land = Landing(spark, small)
    for ym, rows in [*((m, land.trips) for m in MONTHS), ("2026-06", delivered)]:
        trips.load_month(wh.bronze_trips, rows, ym, AT)
    wh.build_silver_trips(spark, DEFAULT_AS_OF, AT)
    layers.built_weather_dimension(spark, land, wh)
    trips.build_fact(wh.fact, trips.valid_trips(wh.silver_trips.read(spark)), wh.dim_weather.read(spark).select("weather_key"), AT)
    stamps = ["ingestion_time", "silver_at", "created_at"]
    for name in ("silver_trips", "fact"):
        assert merge.compare_tables(getattr(grown, name).read(spark), getattr(wh, name).read(spark), ignore=stamps).first()["equal"], name
    kept = grown.fact.read(spark).join(old_rows.withColumnRenamed("created_at", "first"), "trip_key")
    assert kept.count() == old_rows.count() and kept.filter("created_at <> first").count() == 0 and created is not None
    counts = {r["change"]: r["count"] for r in changed.groupBy("change").count().collect()}
    after = grown.silver_trips.read(spark)
    assert counts["inserted"] == after.count() - before.count() > 0 and counts["updated"] > 0
    commits = grown.silver_trips.commits(spark), grown.fact.commits(spark)
    assert layers.fold_month(grown, delivered, "2026-06").count() == 0
    assert (grown.silver_trips.commits(spark), grown.fact.commits(spark)) == commits


def test_changes_name_what_an_upsert_does(spark, wh):
    """Made-up rows: a new key, a higher and a lower value, ties on it, NULL keys and NULL values."""
    table = merge.Table(f"{wh.root}/t", schemas.struct(("k", schemas.I), ("v", schemas.I), ("w", schemas.S), ("at", schemas.I)))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int, w string, at int")
    table.replace(rows((1, 5, "a", 0), (2, 5, "a", 0), (3, 5, "b", 0), (4, 5, "a", 0), (None, None, "a", 0), (6, 1, "a", 0)))
    new = rows((1, 6, "a", 1), (2, 4, "z", 1), (3, 5, "a", 1), (4, 5, "b", 1), (None, 0, "a", 1), (5, None, None, 1), (6, 1, "a", 1))
    found = merge.changes(table, new, ["k"], by="v", ignore=["at"])
    assert {r.k: r.change for r in found.collect()} == {1: "updated", 4: "unchanged", None: "updated", 5: "inserted"}


def test_month_increment_covers_every_silver_trip(spark, small):
    got = layers.silver_month_increment(spark, small).toPandas()
    assert list(got.columns) == [*schemas.TRIP_KEY, "fare_amount", "in_fact", "weather_key", "change"]
    assert not got.duplicated(schemas.TRIP_KEY).any() and set(got.change) == {"inserted", "updated", "unchanged"}
    june = got[got.lpep_pickup_datetime >= "2026-06-01 00:00:00"]
    assert len(june) and june[june.lpep_pickup_datetime < "2026-07-01"].weather_key.isna().all()


def test_late_weather_reaches_only_dates_that_wait_for_it(spark, small, monkeypatch):
    opened = []
    read = merge.Table.read

    def noted(self, spark, parts=None, without=None):
        opened.extend([parts] if self.path.endswith("fact_taxi_trip") else [])
        return read(self, spark, parts, without)

    monkeypatch.setattr(merge.Table, "read", noted)
    got = {str(r.pickup_date): r for r in layers.late_weather_refresh(spark, small).collect()}
    april = [d for d in got if d.startswith("2026-04")]
    assert len(april) > 20 and all(got[d].waiting_before > got[d].waiting_after == 0 for d in april)
    assert all(r.trips >= r.waiting_before for r in got.values())
    strays = [r for d, r in got.items() if not "2026-03-31" <= d <= "2026-04-30"]
    assert strays and all(r.waiting_after == r.waiting_before for r in strays)
    joined = [set(parts) for parts in opened if parts]
    assert joined and all(parts <= set(got) and max(parts) <= "2026-04-30" for parts in joined)


def test_refresh_after_a_stop_before_gold_catches_up(spark, small, wh):
    """The second month reached Silver but not the fact; the third month's refresh brings both."""
    land = Landing(spark, small)
    wh.load_zones(land, AT)
    wh.load_weather(land, AT)
    wh.build_silver_zones(spark, AT)
    wh.build_silver_weather(spark, AT)
    for i, ym in enumerate(MONTHS):
        stamp = AT + dt.timedelta(hours=i)
        wh.load_trips(land, ym, stamp)
        wh.build_silver_trips(spark, DEFAULT_AS_OF, stamp, year_month=ym)
        if i != 1:
            wh.build_gold(spark, stamp, increment=True)
    valid = trips.valid_trips(wh.silver_trips.read(spark))
    assert wh.fact.read(spark).count() == valid.count()
    assert wh.dim_date.read(spark).count() == weather.date_bounds(wh.dim_weather.read(spark).select("weather_date"), valid).first()["span_days"]
