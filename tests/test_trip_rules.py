"""Edge rows: every row rule fires on its boundary, repairs and keys behave as specified."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import rules
from mobilake.plans import trips
from mobilake.sources import landing

AS_OF = dt.datetime(2026, 7, 1)
AT = dt.datetime(2026, 7, 2, 12, 0, 0)

BASE = dict(
    vendor_id=2, lpep_pickup_datetime=dt.datetime(2026, 3, 2, 8, 10, 0), lpep_dropoff_datetime=dt.datetime(2026, 3, 2, 8, 25, 30),
    store_and_fwd_flag="N", ratecode_id=1, pu_location_id=74, do_location_id=75, passenger_count=1, trip_distance=2.5,
    fare_amount=14.0, extra=1.0, mta_tax=0.5, tip_amount=3.0, tolls_amount=0.0, improvement_surcharge=1.0,
    total_amount=19.5, payment_type=1, trip_type=1, congestion_surcharge=0.0, cbd_congestion_fee=0.0,
    ingestion_time=AT, source_file="green_tripdata_2026-03.parquet",
)

# Each case changes the base trip and states the rules it must fire.
CASES = {
    "base": ({}, []),
    "null_dropoff": ({"lpep_dropoff_datetime": None}, [1]),
    "reversed": ({"lpep_dropoff_datetime": dt.datetime(2026, 3, 2, 8, 9, 59)}, [2]),
    "zero_duration": ({"lpep_dropoff_datetime": dt.datetime(2026, 3, 2, 8, 10, 0)}, [7]),
    "before_era": ({"lpep_pickup_datetime": dt.datetime(2008, 12, 31, 23, 59, 59),
                    "lpep_dropoff_datetime": dt.datetime(2009, 1, 1, 0, 10, 0)}, [3]),
    "era_start": ({"lpep_pickup_datetime": dt.datetime(2009, 1, 1, 0, 0, 0),
                   "lpep_dropoff_datetime": dt.datetime(2009, 1, 1, 0, 10, 0)}, []),
    "future": ({"lpep_pickup_datetime": dt.datetime(2026, 7, 1, 0, 0, 1),
                "lpep_dropoff_datetime": dt.datetime(2026, 7, 1, 0, 10, 0)}, [3]),
    "zone_265": ({"pu_location_id": 265}, []),
    "zone_266": ({"pu_location_id": 266}, [4]),
    "dropoff_zone_null": ({"do_location_id": None}, [5]),
    "no_source": ({"source_file": None}, [6]),
    "cash_tip": ({"payment_type": 2}, [18]),
    "dispatch_vendor": ({"vendor_id": 6, "passenger_count": None, "ratecode_id": None, "payment_type": None,
                         "trip_type": None, "store_and_fwd_flag": None, "congestion_surcharge": None}, [13, 14, 15, 16]),
    "refund": ({"fare_amount": -14.0, "extra": -1.0, "tip_amount": -3.0, "total_amount": -19.5}, [8, 9, 10]),
    "rate_7": ({"ratecode_id": 7}, [14]),
    "negative_distance": ({"trip_distance": -0.1}, [11]),
    "zero_passengers": ({"passenger_count": 0}, [13]),
    "unknown_payment": ({"payment_type": 7}, [15]),
    "unknown_trip_type": ({"trip_type": 3}, [16]),
    "unknown_vendor": ({"vendor_id": 5}, [17]),
    "junk_flag": ({"store_and_fwd_flag": " N"}, [19]),
    "short_big_fare": ({"fare_amount": 300.0, "trip_distance": 0.0,
                        "lpep_dropoff_datetime": dt.datetime(2026, 3, 2, 8, 10, 59)}, [12, 20]),
    "minute_big_fare": ({"fare_amount": 300.0, "trip_distance": 0.0,
                         "lpep_dropoff_datetime": dt.datetime(2026, 3, 2, 8, 11, 0)}, [12]),
}


def bronze_frame(spark, rows):
    cols = [f.name for f in schemas.BRONZE_TRIPS.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.BRONZE_TRIPS)


@pytest.fixture(scope="module")
def cases(spark):
    rows = [{**BASE, **change} for change, _ in CASES.values()]
    names = list(CASES)
    out = {}
    verdicts = trips.row_verdicts(bronze_frame(spark, rows), AS_OF).collect()
    tagged = rules.classify(trips.repair(rules.tag_issues(bronze_frame(spark, rows), trips.trip_rules(AS_OF)))).collect()
    for name, v, t in zip(names, verdicts, tagged):
        out[name] = (v, t)
    return out


@pytest.mark.parametrize("name", list(CASES))
def test_rule_fires_exactly(cases, name):
    verdict, _ = cases[name]
    assert verdict["fired_rules"] == CASES[name][1]


@pytest.mark.parametrize("name", list(CASES))
def test_status_follows_rules(cases, name):
    verdict, tagged = cases[name]
    fired = CASES[name][1]
    expected = "FAIL" if any(r <= 6 for r in fired) else ("WARN" if fired else "PASS")
    assert verdict["dq_status"] == expected
    assert tagged["dq_status"] == expected
    assert len(tagged["qc_error_descriptions"]) == len(fired)
    assert all(m.startswith(("FAIL: ", "WARN: ")) for m in tagged["qc_error_descriptions"])


def test_repairs(cases):
    _, cash = cases["cash_tip"]
    assert cash["tip_amount"] == 0.0 and cash["total_amount"] == 19.5
    _, dispatch = cases["dispatch_vendor"]
    assert (dispatch["passenger_count"], dispatch["ratecode_id"], dispatch["payment_type"], dispatch["trip_type"]) == (1, 99, 5, 1)
    assert dispatch["congestion_surcharge"] is None
    _, refund = cases["refund"]
    assert (refund["extra"], refund["tip_amount"], refund["fare_amount"], refund["total_amount"]) == (0.0, 0.0, -14.0, -19.5)
    _, rate7 = cases["rate_7"]
    assert rate7["ratecode_id"] == 7
    _, z266 = cases["zone_266"]
    assert z266["pu_location_id"] is None
    _, z265 = cases["zone_265"]
    assert z265["pu_location_id"] == 265


def test_cash_tip_zeroed_even_when_null(spark):
    df = trips.repair(bronze_frame(spark, [{**BASE, "payment_type": 2, "tip_amount": None}]))
    assert df.first()["tip_amount"] == 0.0


def test_dedup_keeps_highest_fare_and_separate_totals(spark):
    rows = [BASE, {**BASE, "fare_amount": 15.0}, {**BASE, "total_amount": 20.0}]
    silver = trips.silver_rows(bronze_frame(spark, rows), AS_OF, AT).collect()
    assert sorted((r["total_amount"], r["fare_amount"]) for r in silver) == [(19.5, 15.0), (20.0, 14.0)]


def test_dedup_groups_null_keys_together(spark):
    rows = [{**BASE, "pu_location_id": 0}, {**BASE, "pu_location_id": 999, "fare_amount": 16.0}]
    silver = trips.silver_rows(bronze_frame(spark, rows), AS_OF, AT).collect()
    assert len(silver) == 1 and silver[0]["fare_amount"] == 16.0 and silver[0]["dq_status"] == "FAIL"


def fact_of(spark, rows, hours=("2026030213", "2026030912")):
    silver = trips.silver_rows(bronze_frame(spark, rows), AS_OF, AT)
    keys = spark.createDataFrame([(h,) for h in hours], "weather_key string")
    return trips.fact_rows(trips.valid_trips(silver), keys, AT)


def test_fact_keys_duration_and_weather_hour(spark):
    moved = {**BASE, "lpep_pickup_datetime": dt.datetime(2026, 3, 9, 8, 10), "lpep_dropoff_datetime": dt.datetime(2026, 3, 9, 8, 25, 30)}
    early = {**BASE, "lpep_pickup_datetime": dt.datetime(2009, 1, 1), "lpep_dropoff_datetime": dt.datetime(2009, 1, 1, 0, 10)}
    got = {r["lpep_pickup_datetime"]: r for r in fact_of(spark, [BASE, moved, early]).collect()}
    base = got[BASE["lpep_pickup_datetime"]]
    assert base["trip_duration_minutes"] == 15.5
    assert base["weather_key"] == "2026030213"
    assert base["vendor_name"] == "VeriFone Inc." and base["payment_type"] == "Credit card"
    assert base["ratecode_description"] == "Standard rate" and base["trip_type_description"] == "Street-hail"
    assert len(base["trip_key"]) == 32
    assert got[moved["lpep_pickup_datetime"]]["weather_key"] == "2026030912"
    assert got[dt.datetime(2009, 1, 1)]["weather_key"] is None


def test_dst_wall_clock_and_elapsed(spark):
    from mobilake.functions.columns import elapsed_seconds

    row = {**BASE, "lpep_pickup_datetime": dt.datetime(2026, 3, 8, 1, 55), "lpep_dropoff_datetime": dt.datetime(2026, 3, 8, 3, 5)}
    f = fact_of(spark, [row]).select(
        "trip_duration_minutes", (elapsed_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60).alias("elapsed")
    ).first()
    assert f["trip_duration_minutes"] == 70.0 and f["elapsed"] == 10.0


def test_trip_key_keeps_null_positions_apart(spark):
    a = {**BASE, "pu_location_id": None, "do_location_id": 5}
    b = {**BASE, "pu_location_id": 5, "do_location_id": None}
    df = bronze_frame(spark, [a, b]).select(trips.trip_key().alias("k"))
    assert df.distinct().count() == 2


def test_rate_code_seven_is_labelled_unknown(spark):
    f = fact_of(spark, [{**BASE, "ratecode_id": 7}]).first()
    assert f["ratecode_id"] == 7 and f["ratecode_description"] == "Unknown"


def test_views_partition_silver(spark):
    rows = [BASE, {**BASE, "lpep_dropoff_datetime": None}, {**BASE, "payment_type": 2, "total_amount": 21.0}]
    silver = trips.silver_rows(bronze_frame(spark, rows), AS_OF, AT)
    n = silver.count()
    valid = trips.valid_trips(silver).count()
    quarantined = trips.quarantined_trips(silver)
    unclassified = trips.unclassified_trips(silver).count()
    assert valid + quarantined.count() + unclassified == n
    q = quarantined.first()
    assert q["fail_count"] == 1 and q["fail_reasons"][0].startswith("FAIL:")


def test_hot_key_holding_a_third_of_rows(spark):
    """One trip repeated with many fares (a third of all rows) collapses to its highest fare,
    while every other trip passes through untouched."""
    others = [{**BASE, "lpep_pickup_datetime": dt.datetime(2026, 3, 2, 9, 0) + dt.timedelta(minutes=i),
               "lpep_dropoff_datetime": dt.datetime(2026, 3, 2, 9, 30) + dt.timedelta(minutes=i)} for i in range(200)]
    hot = [{**BASE, "fare_amount": 10.0 + (i % 37)} for i in range(100)]
    silver = trips.silver_rows(bronze_frame(spark, others + hot), AS_OF, AT)
    rows = silver.collect()
    assert len(rows) == 201
    kept = [r for r in rows if r["lpep_pickup_datetime"] == BASE["lpep_pickup_datetime"]]
    assert len(kept) == 1 and kept[0]["fare_amount"] == 46.0


@pytest.mark.parametrize("wanted", [rules.valid_rows, rules.quarantined_rows])
def test_filter_on_derived_status_tests_only_fail_rules(spark, small, wanted):
    """Whether a fare is negative can't change whether a trip is quarantined, so it isn't looked at."""
    bronze = trips.bronze_rows(landing.landed_trips(spark, f"{small}/trip_records.parquet"), AT)
    judged = trips.row_verdicts(bronze, AS_OF).withColumn("qc_error_descriptions", F.array(F.lit("")))
    plan = wanted(judged).select("lpep_pickup_datetime")._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert "source_file" in condition and "fare_amount" not in condition


def test_valid_rows_have_a_known_status(spark):
    stored = spark.createDataFrame([("PASS",), ("WARN",), ("FAIL",), (None,), ("PASS\n",), ("WARNING",)], "dq_status string")
    assert [r.dq_status for r in rules.valid_rows(stored).collect()] == ["PASS", "WARN"]
