"""The check framework: grading boundaries, gates, one scan per table, and faults being caught."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.plans.pipeline import Landing, Layers
from mobilake.quality import audits, catalogue, history

RUN_TS = dt.datetime(2026, 7, 2, 12, 0, 0)


def results_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.DQ_RESULTS)


def rules_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.DQ_RULES)


def result(run, layer, name, status, failed_pct=0.0):
    return (run, RUN_TS, layer, "t", "validity", name, 1, 100, failed_pct, 5.0, status)


@pytest.mark.parametrize("fails, verdict", [(4, "PROCEED"), (5, "STOP_MANY_FAILURES")])
def test_gate_many_failures(spark, fails, verdict):
    rows = [result("r", "bronze", f"c{i}", "FAIL") for i in range(fails)] + [result("r", "bronze", "ok", "PASS")]
    rules = rules_frame(spark, [("bronze", "t", "validity", f"c{i}", 5.0, "d", "[tolerated] x", "FLAG", False, "table_rows") for i in range(6)])
    gate = history.layer_gate(results_frame(spark, rows), rules).first()
    assert gate["verdict"] == verdict
    summary = history.run_summary(results_frame(spark, rows), rules).first()
    assert summary["overall_status"] == "WARN"


def test_gate_reasons_in_order(spark):
    rules = rules_frame(spark, [("silver", "t", "validity", "b", 0.0, "d", "[structural] x", "FLAG", True, "scalar")])
    blocking = [result("s1", "silver", "b", "FAIL"), result("s1", "silver", "every_bronze_file_present", "FAIL")]
    unprocessed = [result("s2", "silver", "every_bronze_file_present", "FAIL")]
    quarantine = [result("s3", "silver", "quarantine_rate_within_limit", "WARN", 5.0)]
    verdicts = {r["run_id"]: r for r in history.layer_gate(results_frame(spark, blocking + unprocessed + quarantine), rules).collect()}
    assert verdicts["s1"]["verdict"] == "STOP_BLOCKING" and verdicts["s1"]["blocking_names"] == ["b"]
    assert verdicts["s2"]["verdict"] == "STOP_UNPROCESSED_FILE"
    assert verdicts["s3"]["verdict"] == "STOP_QUARANTINE"


def test_repeated_runs_count_once(spark):
    rows = [result("r", "bronze", "a", "PASS"), result("r", "bronze", "b", "WARN")]
    rules = rules_frame(spark, [("bronze", "t", "validity", "a", 5.0, "d", "x", "FLAG", False, "table_rows")])
    s = history.run_summary(results_frame(spark, rows + rows), rules).first()
    assert (s["checks_run"], s["checks_passed"], s["checks_warned"]) == (2, 1, 1)


def test_catalogue_has_217_unique_checks(spark):
    checks = catalogue.all_checks(spark)
    assert len(checks) == 217
    assert len({(c.layer, c.table, c.name) for c in checks}) == 217
    per_layer = {layer: sum(1 for c in checks if c.layer == layer) for layer in ("bronze", "silver", "gold")}
    assert per_layer == {"bronze": 115, "silver": 69, "gold": 33}


@pytest.fixture(scope="module")
def layers(spark, small):
    return Layers(Landing(spark, small))


def test_audit_writes_results_before_gate_raises(spark, small):
    from mobilake.plans.pipeline import Warehouse, now
    from mobilake.session import shared_dir

    land = Landing(spark, small)
    wh = Warehouse(f"{shared_dir(spark)}/audit-{uuid.uuid4().hex[:8]}")
    wh.load_trips(land, "2026-03", now())
    wh.load_zones(land, now())
    wh.load_weather(land, now())
    run = str(uuid.uuid4())
    try:
        audits.audit_bronze(spark, wh, land, run, RUN_TS, enforce=True)
        raised = False
    except audits.GateStopped:
        raised = True
    stored = wh.dq_results.read(spark).filter(F.col("run_id") == run)
    assert stored.count() == 115
    log = wh.dq_run_log.read(spark).filter(F.col("run_id") == run).first()
    assert log["checks_run"] == 115
    verdict = audits.gate_verdict(stored, audits.blocking_rules(spark, catalogue.all_checks(spark)), "bronze")["verdict"]
    assert raised == (verdict != "PROCEED")
