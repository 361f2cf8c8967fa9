"""Approximate profiles against brute-force exact answers over the same landed trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from mobilake.functions.columns import wall_seconds
from mobilake.plans.pipeline import Landing
from mobilake.queries import profiles

KEY = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount"]


def test_key_cardinality_within_two_percent(spark, medium):
    got = profiles.approx_trip_key_cardinality(spark, medium).first()
    trips = Landing(spark, medium).trips
    exact = trips.groupBy(*KEY).count().count()
    assert got["rows"] == trips.count()
    assert abs(got["keys"] - exact) <= 0.02 * exact
    assert abs(got["duplicate_share"] - (1 - got["keys"] / got["rows"])) < 1e-12


def test_quantiles_rank_within_tolerance(spark, medium):
    trips = Landing(spark, medium).trips
    measures = {
        "trip_distance": F.col("trip_distance"),
        "duration_minutes": wall_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime") / 60.0,
        "fare_amount": F.col("fare_amount"),
    }
    rows = profiles.trip_distance_quantiles(spark, medium).collect()
    assert sorted((r["measure"], r["p"]) for r in rows) == sorted((m, p) for m in measures for p in (0.5, 0.9, 0.99, 0.999))
    for r in rows:
        values = trips.select(measures[r["measure"]].alias("x")).filter(F.col("x").isNotNull())
        stats = values.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("x") < r["value"]).alias("lt"),
            F.count_if(F.col("x") <= r["value"]).alias("le"),
        ).first()
        n, target, slack = stats["n"], r["p"] * stats["n"], 0.001 * stats["n"]
        assert max(stats["lt"] + 1, target - slack) <= min(stats["le"], target + slack), (r, stats)


def test_key_estimate_keeps_null_positions_apart(spark):
    from mobilake.operators.profile import approx_key_cardinality

    df = spark.createDataFrame([(None, 5), (5, None), (5, None)], "a int, b int")
    row = approx_key_cardinality(df, ["a", "b"]).first()
    assert (row["rows"], row["keys"]) == (3, 2)
