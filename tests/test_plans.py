"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs, dedup
combines before its shuffle."""

from __future__ import annotations

from mobilake import schemas
from mobilake.operators import dedup
from mobilake.plans.pipeline import Landing, Layers
from mobilake.sources import landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_and_columns_reach_the_scan(spark, small):
    trips = Landing(spark, small).trips
    p = plan(landing.of_month(trips, "2026-03").select("source_file", "fare_amount"))
    assert "PushedFilters: [IsNotNull(source_file), StringContains(source_file,green_tripdata_2026-03)]" in p
    assert "ReadSchema: struct<fare_amount:double,source_file:string>" in p


def test_dedup_combines_before_the_shuffle(spark, small):
    L = Layers(Landing(spark, small))
    p = plan(dedup.keep_best(L.bronze_trips, schemas.TRIP_KEY, ["fare_amount"]))
    assert "partial_max" in p
    assert p.index("partial_max") > p.index("Exchange hashpartitioning")


def test_fact_joins_weather_hours_by_broadcast(spark, small):
    L = Layers(Landing(spark, small))
    p = plan(L.fact)
    assert "BroadcastHashJoin" in p
