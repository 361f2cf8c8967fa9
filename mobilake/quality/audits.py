"""Audit runs: evaluate a layer's suites, record results and a summary, then gate.

The results of a run are written before the gate decides, so a stopped pipeline still leaves its
evidence. The gate reports a verdict; it raises only when enforcing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.operators import merge
from mobilake.plans import trips as trip_plan
from mobilake.quality import history, suites
from mobilake.quality.checks import Check, run_checks

C = F.col
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


class GateStopped(RuntimeError):
    """Raised by an enforcing gate whose verdict is not PROCEED."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def blocking_rules(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """The checks as a small rules table (layer, table, name, threshold, blocking)."""
    rows = [(c.layer, c.table, c.name, float(c.threshold), c.blocking, c.description) for c in checks]
    return spark.createDataFrame(
        rows, "layer string, table_name string, check_name string, threshold_pct double, blocking boolean, rule_description string"
    )


# ------------------------------------------------------------------ suites per layer

def bronze_suites(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, landed: DataFrame, loaded: DataFrame | None = None
) -> list[tuple[list[Check], DataFrame]]:
    """The Bronze suites with the frame each is evaluated on: trips, zones and prepared weather."""
    w = suites.prepared_bronze_weather(weather)
    return [
        (suites.bronze_trip_checks(trips, zones, landed, loaded), trips),
        (suites.bronze_zone_checks(zones), zones),
        (suites.bronze_weather_checks(w), w),
    ]


def silver_suites(
    silver_trips: DataFrame, bronze_trips: DataFrame, silver_zones: DataFrame, bronze_zones: DataFrame,
    silver_weather: DataFrame, bronze_weather: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
) -> list[tuple[list[Check], DataFrame]]:
    """The Silver suites with the frame each is evaluated on: trips, zones and prepared weather."""
    w = suites.prepared_silver_weather(silver_weather)
    return [
        (suites.silver_trip_checks(silver_trips, bronze_trips, silver_zones, silver_weather, as_of), silver_trips),
        (suites.silver_zone_checks(silver_zones, bronze_zones), silver_zones),
        (suites.silver_weather_checks(w, bronze_weather), w),
    ]


def gold_suites(
    dim_date: DataFrame, dim_weather: DataFrame, dim_zone: DataFrame, fact: DataFrame, valid: DataFrame,
) -> list[tuple[list[Check], DataFrame]]:
    """The Gold suites with the frame each is evaluated on: the three dimensions and the fact."""
    return [
        (suites.dim_date_checks(), dim_date),
        (suites.dim_weather_checks(), dim_weather),
        (suites.dim_zone_checks(), dim_zone),
        (suites.fact_checks(fact, valid, dim_zone, dim_date, dim_weather), fact),
    ]


def evaluate(pairs: list[tuple[list[Check], DataFrame]], run_id: str, run_ts: dt.datetime) -> DataFrame:
    """All ``dq_results`` rows of one run."""
    return _union([run_checks(cs, df, run_id, run_ts) for cs, df in pairs])


# ------------------------------------------------------------------ recording and gating

def summarise(results: DataFrame, rules: DataFrame, finished_at: dt.datetime) -> DataFrame:
    """The run log row: counts and the overall verdict (FAIL on a blocking failure)."""
    s = history.run_summary(results, rules)
    return s.withColumn("finished_at", F.lit(finished_at).cast("timestamp")).select(
        *[f.name for f in schemas.DQ_RUN_LOG.fields]
    )


def gate_verdict(results: DataFrame, rules: DataFrame, layer: str) -> dict:
    """The gate's one-row verdict for a run's results: Bronze and Silver use the layer gate,
    Gold stops on blocking failures."""
    if layer in ("bronze", "silver"):
        row = history.layer_gate(results, rules).first()
        return row.asDict() if row else {"verdict": "PROCEED", "blocking_names": []}
    r = history.with_blocking(history.distinct_results(results), rules)
    row = r.agg(
        F.count_if(C("blocking") & (C("status") == "FAIL")).alias("blocking_failed"),
        F.sort_array(F.collect_set(F.when(C("blocking") & (C("status") == "FAIL"), C("check_name")))).alias("blocking_names"),
    ).first()
    verdict = "STOP_BLOCKING" if row["blocking_failed"] else "PROCEED"
    return {"verdict": verdict, "blocking_names": row["blocking_names"], "blocking_failed": row["blocking_failed"]}


def record(spark: SparkSession, results_table: merge.Table, log_table: merge.Table, results: DataFrame,
           checks: list[Check], run_id: str, layer: str, enforce: bool) -> DataFrame:
    """Write the run's results and summary, then gate. Returns the stored results of the run."""
    merge.replace_run(results_table, results, run_id, layer)
    stored = results_table.read(spark).filter((C("run_id") == run_id) & (C("layer") == layer))
    rules = blocking_rules(spark, checks)
    log_table.append(summarise(stored, rules, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    verdict = gate_verdict(stored, rules, layer)
    if enforce and verdict["verdict"] != "PROCEED":
        raise GateStopped(f"{layer} gate: {verdict['verdict']} {verdict.get('blocking_names') or ''}".strip())
    return stored


def audit_bronze(spark: SparkSession, wh, land, run_id: str, run_ts: dt.datetime, enforce: bool = False,
                 year_month: str | None = None) -> DataFrame:
    """The Bronze audit. With ``year_month`` load fidelity compares only that month's files,
    landed and loaded, so that neither months still waiting nor earlier ones look like a fault."""
    from mobilake.sources.landing import of_month

    landed = land.trips if year_month is None else of_month(land.trips, year_month)
    stored = wh.bronze_trips.read(spark)
    loaded = None if year_month is None else of_month(stored, year_month)
    pairs = bronze_suites(stored, wh.bronze_zones.read(spark), wh.bronze_weather.read(spark), landed, loaded)
    checks = [c for cs, _ in pairs for c in cs]
    return record(spark, wh.dq_results, wh.dq_run_log, evaluate(pairs, run_id, run_ts), checks, run_id, "bronze", enforce)


def audit_silver(spark: SparkSession, wh, run_id: str, run_ts: dt.datetime, enforce: bool = False,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The Silver audit: 69 checks over the stored Silver tables and their Bronze sources."""
    pairs = silver_suites(
        wh.silver_trips.read(spark), wh.bronze_trips.read(spark), wh.silver_zones.read(spark),
        wh.bronze_zones.read(spark), wh.silver_weather.read(spark), wh.bronze_weather.read(spark), as_of,
    )
    checks = [c for cs, _ in pairs for c in cs]
    return record(spark, wh.dq_results, wh.dq_run_log, evaluate(pairs, run_id, run_ts), checks, run_id, "silver", enforce)


def audit_gold(spark: SparkSession, wh, run_id: str, run_ts: dt.datetime, enforce: bool = False) -> DataFrame:
    """The Gold audit: 33 checks over the dimensions, the fact and its foreign keys."""
    valid = trip_plan.valid_trips(wh.silver_trips.read(spark))
    pairs = gold_suites(wh.dim_date.read(spark), wh.dim_weather.read(spark), wh.dim_zone.read(spark), wh.fact.read(spark), valid)
    checks = [c for cs, _ in pairs for c in cs]
    return record(spark, wh.dq_results, wh.dq_run_log, evaluate(pairs, run_id, run_ts), checks, run_id, "gold", enforce)
