"""The command line runs named jobs and whole months."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from mobilake.__main__ import main
from mobilake.operators.merge import filesystem
from mobilake.plans.pipeline import Landing, Warehouse
from mobilake.session import shared_dir


def test_job_writes_its_result(spark, small):
    out = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    assert main(["job", "--landing", small, "--name", "covered_months", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r["month"] for r in rows} == {"2026-03", "2026-04", "2026-05"}


def test_unknown_job_is_refused(spark, small):
    with pytest.raises(SystemExit):
        main(["job", "--landing", small, "--name", "no_such_job", "--output", "/nonexistent"])


def test_refresh_from_fetched_files(spark, small):
    root = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    table = Landing(spark, small)
    names = [r[0] for r in table.trips.select("source_file").distinct().collect()]
    for name in names:
        table.trips.filter(F.col("source_file") == name).drop("source_file").coalesce(1).write.parquet(f"{root}/parts/{name}")
        fs, folder = filesystem(spark, f"{root}/parts/{name}")
        part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
        to = filesystem(spark, f"{root}/green-taxi/{name}")[1]
        fs.mkdirs(to.getParent())
        assert fs.rename(part, to)
    table.zones.drop("source_file").write.option("header", True).csv(f"{root}/taxi-zone-lookup")
    table.weather.drop("source_file").coalesce(1).write.option("header", True).csv(f"{root}/weather")
    land, wh = Landing(spark, root), Warehouse(f"{root}/wh")
    assert land.months() == table.months()
    month = land.months()[0]
    assert main(["refresh", "--landing", root, "--warehouse", wh.root, "--month", month, "--no-enforce"]) == 0
    assert wh.bronze_trips.read(spark).count() == table.trips_of(month).count()
    assert wh.bronze_zones.read(spark).count() == table.zones.count()
    assert wh.fact.read(spark).count() > 0


def test_refresh_stops_at_a_failing_gate(spark, small):
    wh = Warehouse(f"{shared_dir(spark)}/cli-wh-{uuid.uuid4().hex[:8]}")
    assert main(["refresh", "--landing", small, "--warehouse", wh.root, "--month", "2026-03"]) == 2
    assert wh.dq_run_log.read(spark).filter("layer = 'bronze'").count() == 1
    assert not wh.fact.exists(spark)
