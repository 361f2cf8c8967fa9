"""Audit runs, the rule catalogue and reports over the landed audit history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mobilake.plans.pipeline import Landing, Warehouse, now
from mobilake.queries.layers import built_gold, built_silver, loaded_bronze
from mobilake.quality import audits, catalogue, history
from mobilake.session import run_folder


def _land(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)


def _run_id() -> str:
    return str(uuid.uuid4())


# ------------------------------------------------------------------ audits of a fresh warehouse

def bronze_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load Bronze and run its 115 checks; results and the run summary are recorded, the gate reports."""
    land, wh = loaded_bronze(spark, folder, "audit-bronze")
    return audits.audit_bronze(spark, wh, land, _run_id(), now(), enforce=False)


def silver_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and run its 69 checks."""
    _, wh = built_silver(spark, folder, "audit-silver")
    return audits.audit_silver(spark, wh, _run_id(), now(), enforce=False)


def gold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold and run its 33 checks."""
    _, wh = built_gold(spark, folder, "audit-gold")
    return audits.audit_gold(spark, wh, _run_id(), now(), enforce=False)


def dq_rule_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalogue of the checks that the latest runs held, and return the stored table."""
    land, wh = _land(spark, folder), Warehouse(run_folder(spark, "catalogue"))
    catalogue.publish(wh.dq_rules, land.check_results, land.check_rules)
    return wh.dq_rules.read(spark)


# ------------------------------------------------------------------ history reports

def check_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each check's failure percentage beside its previous run's."""
    return history.check_trend(_land(spark, folder).check_results)


def check_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Checks whose status, failed rows or threshold changed since their previous run."""
    return history.check_changes(_land(spark, folder).check_results)


def latest_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every result of the newest run that audited the Silver trip table."""
    return history.latest_run_results(_land(spark, folder).check_results)


def run_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per table and status in the newest audit run."""
    return history.run_status_counts(_land(spark, folder).check_results)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per audit run and layer: tables, checks, statuses and the overall verdict."""
    land = _land(spark, folder)
    return history.run_summary(land.check_results, land.check_rules)


def layer_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per Bronze or Silver run: proceed, or the first reason to stop."""
    land = _land(spark, folder)
    return history.layer_gate(land.check_results, land.check_rules)


def open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Non-passing checks of each layer's latest runs, worst first."""
    return history.open_issues(_land(spark, folder).check_results)


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The at-rest integrity checks of the latest Gold runs, most failed rows first."""
    return history.integrity_report(_land(spark, folder).check_results)


def layer_health(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run summary of each layer."""
    land = _land(spark, folder)
    return history.layer_health(land.check_results, land.check_rules)


def inert_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking rules that no audit run has ever produced."""
    land = _land(spark, folder)
    return history.inert_blockers(land.check_results, land.check_rules)


def rule_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rules per rationale tag, with their share."""
    return history.rule_basis(_land(spark, folder).check_rules)


def explain_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Open issues with their rule text and whether they block."""
    land = _land(spark, folder)
    return history.explain_issues(land.check_results, land.check_rules)


def rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Checks run but not catalogued, catalogued but not run, or run with another threshold."""
    land = _land(spark, folder)
    return history.rule_drift(land.check_results, land.check_rules)


def list_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue in layer and category order, flagging thresholds other than 5."""
    return history.list_rules(_land(spark, folder).check_rules)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of the history reports over the landed ``check_results`` and
# ``check_rules`` views. Tests compare the Spark results with them.

RESULTS_ONCE_CTE = """
WITH r AS (SELECT DISTINCT * FROM check_results),
rules AS (
  SELECT layer, table_name, check_name, bool_or(blocking) AS blocking, max(rule_description) AS rule_description
  FROM check_rules GROUP BY ALL
),
latest AS (
  SELECT r.* FROM r JOIN (SELECT layer, max(run_ts) AS m FROM r GROUP BY layer) x
  ON r.layer = x.layer AND r.run_ts = x.m
)
"""

CHECK_TREND_SQL = RESULTS_ONCE_CTE + """
SELECT run_id, run_ts, layer, table_name, check_name, failed_pct,
       lag(failed_pct) OVER w AS prev_failed_pct,
       failed_pct - lag(failed_pct) OVER w AS change_pct
FROM r WINDOW w AS (PARTITION BY layer, table_name, check_name ORDER BY run_ts, run_id)
"""

CHECK_CHANGES_SQL = RESULTS_ONCE_CTE + """
, l AS (
  SELECT *, lag(status) OVER w AS prev_status, lag(failed_rows) OVER w AS prev_failed_rows,
         lag(threshold_pct) OVER w AS prev_threshold_pct, row_number() OVER w AS k
  FROM r WINDOW w AS (PARTITION BY layer, table_name, check_name ORDER BY run_ts, run_id)
)
SELECT run_id, run_ts, layer, table_name, check_name, status, prev_status, failed_rows, prev_failed_rows,
       threshold_pct, prev_threshold_pct
FROM l
WHERE k > 1 AND (status IS DISTINCT FROM prev_status OR failed_rows IS DISTINCT FROM prev_failed_rows
                 OR threshold_pct IS DISTINCT FROM prev_threshold_pct)
"""

LATEST_RUN_RESULTS_SQL = RESULTS_ONCE_CTE + """
SELECT run_id, table_name, check_name, status, failed_rows, total_rows FROM r
WHERE run_id = (SELECT run_id FROM r WHERE table_name = 'green_taxi_clean' ORDER BY run_ts DESC, run_id DESC LIMIT 1)
"""

RUN_STATUS_COUNTS_SQL = RESULTS_ONCE_CTE + """
SELECT table_name, status, count(*) AS checks FROM r
WHERE run_id = (SELECT run_id FROM r ORDER BY run_ts DESC, run_id DESC LIMIT 1)
GROUP BY table_name, status
"""

RUN_SUMMARY_BODY = """
, summary AS (
  SELECT r.run_id, r.layer, max(r.run_ts) AS run_ts,
         CAST(count(DISTINCT r.table_name) AS INTEGER) AS tables_checked,
         CAST(count(DISTINCT (r.table_name, r.check_name)) AS INTEGER) AS checks_run,
         CAST(count(*) FILTER (WHERE r.status = 'PASS') AS INTEGER) AS checks_passed,
         CAST(count(*) FILTER (WHERE r.status = 'WARN') AS INTEGER) AS checks_warned,
         CAST(count(*) FILTER (WHERE r.status = 'FAIL') AS INTEGER) AS checks_failed,
         CASE WHEN count(*) FILTER (WHERE coalesce(rules.blocking, false) AND r.status = 'FAIL') > 0 THEN 'FAIL'
              WHEN count(*) FILTER (WHERE r.status IS DISTINCT FROM 'PASS') > 0 THEN 'WARN'
              ELSE 'PASS' END AS overall_status
  FROM r LEFT JOIN rules USING (layer, table_name, check_name)
  GROUP BY r.run_id, r.layer
)
"""

RUN_SUMMARY_SQL = RESULTS_ONCE_CTE + RUN_SUMMARY_BODY + "SELECT * FROM summary"

LAYER_HEALTH_SQL = RESULTS_ONCE_CTE + RUN_SUMMARY_BODY + """
SELECT s.run_id, s.layer, s.run_ts, s.checks_run, s.checks_failed, s.overall_status
FROM summary s JOIN (SELECT layer, max(run_ts) AS m FROM summary GROUP BY layer) x
ON s.layer = x.layer AND s.run_ts = x.m
"""

LAYER_GATE_SQL = RESULTS_ONCE_CTE + """
, g AS (
  SELECT r.run_id, max(r.layer) AS layer,
         count(*) FILTER (WHERE r.status = 'FAIL') AS failed_checks,
         count(*) FILTER (WHERE r.status = 'FAIL' AND coalesce(rules.blocking, false)) AS blocking_failed,
         list_sort(coalesce(list(DISTINCT r.check_name) FILTER (WHERE r.status = 'FAIL' AND coalesce(rules.blocking, false)), [])) AS blocking_names,
         count(*) FILTER (WHERE r.check_name = 'every_bronze_file_present' AND r.status = 'FAIL') AS unprocessed,
         count(*) FILTER (WHERE r.check_name = 'quarantine_rate_within_limit' AND r.failed_pct >= 5) AS quarantine
  FROM r LEFT JOIN rules USING (layer, table_name, check_name)
  WHERE r.layer IN ('bronze', 'silver')
  GROUP BY r.run_id
)
SELECT run_id, layer, failed_checks, blocking_failed, blocking_names,
       CASE WHEN blocking_failed > 0 THEN 'STOP_BLOCKING'
            WHEN layer = 'silver' AND unprocessed > 0 THEN 'STOP_UNPROCESSED_FILE'
            WHEN layer = 'silver' AND quarantine > 0 THEN 'STOP_QUARANTINE'
            WHEN failed_checks >= 5 THEN 'STOP_MANY_FAILURES'
            ELSE 'PROCEED' END AS verdict
FROM g
"""

OPEN_ISSUES_SQL = RESULTS_ONCE_CTE + """
SELECT run_id, layer, table_name, check_name, status, failed_rows, failed_pct, threshold_pct
FROM latest WHERE status IS DISTINCT FROM 'PASS'
ORDER BY CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 WHEN 'PASS' THEN 2 ELSE 3 END,
         failed_pct DESC NULLS FIRST, layer, table_name, check_name
"""

INTEGRITY_REPORT_SQL = RESULTS_ONCE_CTE + """
SELECT run_id, check_name, status, failed_rows, total_rows, failed_pct
FROM latest WHERE layer = 'gold' AND check_category = 'at_rest_integrity'
ORDER BY failed_rows DESC NULLS LAST, check_name
"""

INERT_BLOCKERS_SQL = """
SELECT layer, table_name, check_name FROM check_rules b
WHERE blocking AND NOT EXISTS (
  SELECT 1 FROM check_results r WHERE r.layer = b.layer AND r.check_name = b.check_name
)
"""

RULE_BASIS_SQL = """
WITH b AS (
  SELECT CASE WHEN starts_with(lower(rationale), '[structural]') THEN 'structural'
              WHEN starts_with(lower(rationale), '[tolerated]') THEN 'tolerated'
              WHEN starts_with(lower(rationale), '[provisional]') THEN 'provisional'
              WHEN starts_with(lower(rationale), '[advisory]') THEN 'advisory'
              ELSE 'untagged' END AS basis
  FROM check_rules
)
SELECT basis, count(*) AS rules, round(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct FROM b GROUP BY basis
"""

EXPLAIN_ISSUES_SQL = RESULTS_ONCE_CTE + """
SELECT l.run_id, l.layer, l.table_name, l.check_name, l.status, l.failed_pct, rules.rule_description, rules.blocking
FROM latest l LEFT JOIN rules USING (layer, table_name, check_name)
WHERE l.status IS DISTINCT FROM 'PASS'
"""

RULE_DRIFT_SQL = RESULTS_ONCE_CTE + """
, ran AS (SELECT DISTINCT layer, table_name, check_name, threshold_pct FROM latest),
doc AS (SELECT DISTINCT layer, table_name, check_name, threshold_pct FROM check_rules)
SELECT coalesce(ran.layer, doc.layer) AS layer, coalesce(ran.table_name, doc.table_name) AS table_name,
       coalesce(ran.check_name, doc.check_name) AS check_name,
       CASE WHEN doc.layer IS NULL THEN 'undocumented' WHEN ran.layer IS NULL THEN 'not_run'
            ELSE 'threshold_differs' END AS drift,
       ran.threshold_pct AS ran_threshold, doc.threshold_pct AS rule_threshold
FROM ran FULL OUTER JOIN doc
  ON ran.layer = doc.layer AND ran.table_name = doc.table_name AND ran.check_name = doc.check_name
WHERE doc.layer IS NULL OR ran.layer IS NULL OR ran.threshold_pct IS DISTINCT FROM doc.threshold_pct
"""

LIST_RULES_SQL = """
SELECT layer, table_name, check_category, check_name, threshold_pct, blocking, threshold_pct <> 5 AS non_default
FROM check_rules
ORDER BY CASE layer WHEN 'bronze' THEN 0 WHEN 'silver' THEN 1 WHEN 'gold' THEN 2 ELSE 3 END,
         CASE check_category WHEN 'completeness' THEN 0 WHEN 'uniqueness' THEN 1 WHEN 'validity' THEN 2
              WHEN 'consistency' THEN 3 WHEN 'business' THEN 4 WHEN 'at_rest_integrity' THEN 5 ELSE 6 END,
         table_name, check_name
"""

DQ_RULE_CATALOGUE_SQL = """
WITH newest AS (
  SELECT layer, run_id, run_ts FROM check_results QUALIFY row_number() OVER (PARTITION BY layer ORDER BY run_ts DESC, run_id DESC) = 1
), running AS (
  SELECT DISTINCT r.layer, table_name, check_category, check_name, threshold_pct
  FROM check_results r JOIN newest n ON r.layer = n.layer AND r.run_id = n.run_id AND r.run_ts = n.run_ts
)
SELECT r.layer, r.table_name, r.check_category, r.check_name, r.threshold_pct, d.rule_description, d.rationale, d.silver_action,
       coalesce(d.blocking, false) AS blocking, d.denominator_scope
FROM running r LEFT JOIN check_rules d ON r.layer = d.layer AND r.table_name = d.table_name AND r.check_name = d.check_name
"""
