"""File readers: declared schemas, file-name lineage, strict CSV, and the CSV weather stream."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.plans import weather, zones
from mobilake.plans.pipeline import Landing
from mobilake.session import shared_dir
from mobilake.sources import landing

AT = dt.datetime(2026, 7, 2, 12, 0, 0)
HEADER = "date,temperature_2m,apparent_temperature,precipitation_probability,rain,weather_code,cloud_cover,visibility,wind_speed_10m,wind_gusts_10m,month,latitude,longitude,source_series"


@pytest.fixture
def root(spark):
    return f"{shared_dir(spark)}/sources-{uuid.uuid4().hex[:8]}"


def write_text(spark, path: str, lines: list[str]) -> None:
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_trip_files_carry_their_file_names(spark, small, root):
    land = Landing(spark, small)
    for name in ["green_tripdata_2026-03.parquet", "green_tripdata_2026-04.parquet"]:
        rows = land.trips.filter(F.col("source_file") == name).drop("source_file")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/{name.replace('.parquet', '')}")
    read = landing.read_trip_files(spark, f"{root}/landing/*")
    assert read.columns == [f.name for f in schemas.LANDED_TRIPS.fields]
    names = {r[0] for r in read.select("source_file").distinct().collect()}
    assert all(n.startswith("part-") and n.endswith(".parquet") for n in names) and len(names) == 2


def test_lookup_csv_keeps_text_and_takes_the_last_path_segment(spark, root):
    # A made-up lookup with a padded label and a trailer line, as real exports have.
    write_text(spark, f"{root}/zones", ["LocationID,Borough,Zone,service_zone", "1,EWR,Airport Terminal, EWR ",
                                        "2, N/A ,Nowhere,N/A", ",,,"])
    read = landing.read_lookup_csv(spark, f"{root}/zones")
    bronze = {r["location_id"]: r for r in zones.bronze_rows(read, AT).collect()}
    assert bronze[1]["service_zone"] == " EWR " and bronze[2]["borough"] == " N/A "
    assert None in bronze and all("/" not in r["source_file"] for r in bronze.values())


def test_strict_weather_csv_reads_text_and_fails_on_a_bad_line(spark, root):
    good = [HEADER, "2026-03-01T00:00:00Z,1.5,0.2,10,0.0,3.0,50,24000,10.1,20.2,2026-03,40.7,-74.0,s"]
    write_text(spark, f"{root}/good", good)
    rows = landing.read_strict_csv(spark, f"{root}/good").collect()
    assert rows[0]["weather_code"] == "3.0" and rows[0]["temperature_2m"] == "1.5" and rows[0]["source_file"].startswith("part-")
    write_text(spark, f"{root}/bad", good + ["2026-03-01T01:00:00Z,1.5,\"unterminated"])
    with pytest.raises(Exception):
        landing.read_strict_csv(spark, f"{root}/bad").collect()


def test_a_month_may_come_in_several_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from mobilake.sources import landing

    names = [f"green_tripdata_2026-{end}.parquet" for end in ("03", "03-001", "03-002", "04")]
    for name in names:
        pq.write_table(pa.table({"trip_distance": [1.0]}), tmp_path / name)
    got = landing.read_month(spark, str(tmp_path), "2026-03").select("source_file").collect()
    assert sorted(r[0] for r in got) == sorted(names[:3])
