"""File streams survive restarts and replays; API responses unpack exactly or are rejected."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.plans import trips
from mobilake.plans.pipeline import Landing
from mobilake.session import shared_dir
from mobilake.sources import weather_api, weather_csv


@pytest.fixture
def root(spark):
    return f"{shared_dir(spark)}/ingest-{uuid.uuid4().hex[:8]}"


def land_files(land: Landing, folder: str, names: list[str]):
    """Write the landed trip rows of the named files into a landing folder, one Parquet per file."""
    for name in names:
        land.trips.filter(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def response(spark, rid, start, hours, interval=3600, variables=9, short=False):
    n = hours - (1 if short else 0)
    values = [[float(v * 100 + k) if k != 2 else None for k in range(n)] for v in range(variables)]
    row = (rid, '{"latitude": 40.7, "longitude": -73.99}', start, start + hours * 3600, interval, 0, values, b"raw")
    return spark.createDataFrame([row], schemas.WEATHER_RESPONSES)


def test_unpack_accepts_and_rejects(spark):
    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    good = response(spark, 1, start, 24)
    bad = response(spark, 2, start, 24, interval=1800).unionByName(response(spark, 3, start, 24, variables=8)).unionByName(
        response(spark, 4, start, 24, short=True))
    rows = weather_api.unpack_hourly(good.unionByName(bad)).collect()
    assert {r["response_id"] for r in rows} == {1}
    assert len(rows) == 24
    third = sorted(rows, key=lambda r: r["weather_hour"])[3]
    assert third["weather_hour"] == dt.datetime(2026, 3, 1, 3, 0) and third["temperature_2m"] == 3.0
    assert third["wind_gusts_10m"] == 803.0
    assert sorted(rows, key=lambda r: r["weather_hour"])[2]["rain"] is None
    report = {r["response_id"]: r for r in weather_api.response_report(good.unionByName(bad)).collect()}
    assert report[1]["accepted"] and report[1]["actual_hours"] == 24 and report[1]["duplicate_hours"] == 0
    assert not report[2]["accepted"] and not report[3]["accepted"] and not report[4]["accepted"]


def test_batch_id_is_request_then_payload_hash(spark):
    import hashlib

    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    r = weather_api.batch_ids(response(spark, 1, start, 2)).first()
    expected = hashlib.sha256((r["request_json"] + hashlib.sha256(b"raw").hexdigest()).encode()).hexdigest()
    assert r["batch_id"] == expected


def test_monthly_landing_is_immutable(spark, root):
    start = int(dt.datetime(2026, 3, 31, 22, tzinfo=dt.timezone.utc).timestamp())
    hours = weather_api.unpack_hourly(response(spark, 1, start, 4))
    rows = weather_csv.monthly_rows(hours, "40.7", "-73.99", "test")
    first = {r["month"]: r for r in weather_csv.land_monthly(rows, f"{root}/csv").collect()}
    assert {m: (r["rows"], r["action"]) for m, r in first.items()} == {"2026-03": (2, "written"), "2026-04": (2, "written")}
    again = {r["month"]: r["action"] for r in weather_csv.land_monthly(rows, f"{root}/csv").collect()}
    assert again == {"2026-03": "unchanged", "2026-04": "unchanged"}
    text = spark.read.text(f"{root}/csv/month=2026-03").collect()
    assert any("2026-03-31T22:00:00Z" in r[0] for r in text)
    changed = rows.withColumn("temperature_2m", F.lit("99.0"))
    with pytest.raises(weather_csv.MonthChanged):
        weather_csv.land_monthly(changed, f"{root}/csv")


def test_faults_of_the_combined_weather_series(spark):
    """Made-up fetches of 1 to 4 January 1970: hours 0-47, hours 24-47 again, a rejected half-hourly
    answer for the third day, none of the fourth day's last hour, and two hours nobody asked for."""
    from mobilake.sources import weather_api

    def fetch(i, days, a, b, step=3600):
        request = "{}" if days is None else f'{{"start_date": "1970-01-0{days[0]}", "end_date": "1970-01-0{days[1]}"}}'
        return i, request, a * 3600, b * 3600, step, [[1.0] * (b - a)] * len(weather_api.VARIABLES), b"x"

    schema = "response_id long, request_json string, start_epoch long, end_epoch long, interval_s int, values array<array<double>>, payload binary"
    fetches = [fetch(1, (1, 2), 0, 48), fetch(2, (2, 2), 24, 48), fetch(3, (3, 3), 48, 72, 1800), fetch(4, (4, 4), 72, 95), fetch(5, None, 200, 202), fetch(6, None, 201, 202)]
    found = lambda rows: {int(r.weather_hour.timestamp()) // 3600: r.readings for r in weather_api.series_faults(spark.createDataFrame(rows, schema)).collect()}
    assert found(fetches) == dict.fromkeys(range(24, 48), 2) | dict.fromkeys([*range(48, 72), 95], 0) | {201: 2}
    assert found(fetches[:1] + fetches[2:3]) == dict.fromkeys(range(48, 72), 0)
    assert found(fetches[2:3]) == dict.fromkeys(range(48, 72), 0)
    assert found([]) == {}
