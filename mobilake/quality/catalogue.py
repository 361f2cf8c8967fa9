"""The rule catalogue: the checks that the latest audit runs held, with their documentation.

It follows the recorded results, so it cannot drift from what runs; a curated rules table says what each
check means, why it is there and whether it blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import merge
from mobilake.quality import suites
from mobilake.quality.checks import Check

C = F.col


def all_checks(spark: SparkSession, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> list[Check]:
    """Every check of the three audits, built over empty tables (only their definitions matter)."""
    def empty(schema):
        return spark.createDataFrame([], schema)

    bt, bz, bw = empty(schemas.BRONZE_TRIPS), empty(schemas.BRONZE_ZONES), empty(schemas.BRONZE_WEATHER)
    landed = empty(schemas.LANDED_TRIPS)
    st, sz, sw = empty(schemas.SILVER_TRIPS), empty(schemas.SILVER_ZONES), empty(schemas.SILVER_WEATHER)
    dd, dz, dw, fact = empty(schemas.DIM_DATE), empty(schemas.DIM_ZONE), empty(schemas.DIM_WEATHER), empty(schemas.FACT_TRIP)
    return [
        *suites.bronze_trip_checks(bt, bz, landed),
        *suites.bronze_zone_checks(bz),
        *suites.bronze_weather_checks(bw),
        *suites.silver_trip_checks(st, bt, sz, sw, as_of),
        *suites.silver_zone_checks(sz, bz),
        *suites.silver_weather_checks(sw, bw),
        *suites.dim_date_checks(),
        *suites.dim_weather_checks(),
        *suites.dim_zone_checks(),
        *suites.fact_checks(fact, st, dz, dd, dw),
    ]


def rule_catalogue(results: DataFrame, texts: DataFrame) -> DataFrame:
    """The catalogue as ``dq_rules`` rows: one per check that each layer's newest run holds.

    Category and threshold are the run's. What documents a check comes from its row in ``texts``, as it stands
    there; a check without one is listed too, as not blocking. Rules whose check doesn't run are left out.
    """
    newest = results.groupBy("layer").agg(F.max(F.struct("run_ts", "run_id")).alias("r")).select("layer", C("r.run_id").alias("run_id"), C("r.run_ts").alias("run_ts"))
    running = results.join(newest, ["layer", "run_id", "run_ts"], "left_semi").select("layer", "table_name", "check_category", "check_name", "threshold_pct").distinct()
    documented = texts.select("layer", "table_name", "check_name", "rule_description", "rationale", "silver_action", "blocking", "denominator_scope").distinct()
    return running.join(documented, ["layer", "table_name", "check_name"], "left").withColumn("blocking", F.coalesce("blocking", F.lit(False))).select(*schemas.DQ_RULES.names)


def publish(table: merge.Table, results: DataFrame, texts: DataFrame) -> None:
    """Replace the stored catalogue with that of the latest runs."""
    table.replace(rule_catalogue(results, texts))
