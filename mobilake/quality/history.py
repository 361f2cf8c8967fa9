"""Reports over the audit history (``dq_results``) and the rule catalogue (``dq_rules``).

Histories may hold runs appended twice; every report reads each exact row once. Rules are
matched on (layer, table_name, check_name) after reducing the catalogue to one row per key, so
a repeated rule cannot fan out results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake.operators.joins import broadcast_checked, latest_per_group

C = F.col
RULE_KEY = ["layer", "table_name", "check_name"]
CHECK_KEY = ["layer", "table_name", "check_name"]
LAYER_ORDER = ["bronze", "silver", "gold"]
CATEGORY_ORDER = ["completeness", "uniqueness", "validity", "consistency", "business", "at_rest_integrity"]
STATUS_ORDER = ["FAIL", "WARN", "PASS"]
BASIS_TAGS = ["structural", "tolerated", "provisional", "advisory"]


def rank_of(col: str | Column, values: list[str]) -> Column:
    """Sort rank of a value in a fixed list; unlisted values sort last."""
    c = C(col) if isinstance(col, str) else col
    expr = F.when(c == values[0], 0)
    for i, v in enumerate(values[1:], start=1):
        expr = expr.when(c == v, i)
    return expr.otherwise(len(values))


def distinct_results(results: DataFrame) -> DataFrame:
    """Each exact result row once, however often a run was appended."""
    return results.distinct()


def rule_flags(rules: DataFrame) -> DataFrame:
    """One row per rule key with its blocking flag and threshold."""
    return rules.groupBy(*RULE_KEY).agg(
        F.max(C("blocking").cast("int")).cast("boolean").alias("blocking"),
        F.max("threshold_pct").alias("rule_threshold"),
        F.max("rule_description").alias("rule_description"),
    )


def with_blocking(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Results with the catalogue's blocking flag (False for checks it lacks)."""
    flags = broadcast_checked(rule_flags(rules).select(*RULE_KEY, "blocking"))
    return results.join(flags, RULE_KEY, "left").withColumn("blocking", F.coalesce(C("blocking"), F.lit(False)))


def _ordered(results: DataFrame) -> Window:
    return Window.partitionBy(*CHECK_KEY).orderBy("run_ts", "run_id")


def check_trend(results: DataFrame) -> DataFrame:
    """Each check's failure percentage beside its previous run's, per layer and table."""
    r = distinct_results(results)
    prev = F.lag("failed_pct").over(_ordered(r))
    out = r.withColumn("prev_failed_pct", prev)
    return out.select(
        "run_id", "run_ts", "layer", "table_name", "check_name", "failed_pct", "prev_failed_pct",
        (C("failed_pct") - C("prev_failed_pct")).alias("change_pct"),
    )


def check_changes(results: DataFrame) -> DataFrame:
    """Checks whose status, failed rows or threshold changed since their previous run."""
    r = distinct_results(results)
    w = _ordered(r)
    out = r.withColumns({
        "prev_status": F.lag("status").over(w),
        "prev_failed_rows": F.lag("failed_rows").over(w),
        "prev_threshold_pct": F.lag("threshold_pct").over(w),
        "__has_prev": F.lag(F.lit(1)).over(w).isNotNull(),
    })
    changed = (
        ~C("status").eqNullSafe(C("prev_status"))
        | ~C("failed_rows").eqNullSafe(C("prev_failed_rows"))
        | ~C("threshold_pct").eqNullSafe(C("prev_threshold_pct"))
    )
    return out.filter(C("__has_prev") & changed).select(
        "run_id", "run_ts", "layer", "table_name", "check_name", "status", "prev_status",
        "failed_rows", "prev_failed_rows", "threshold_pct", "prev_threshold_pct",
    )


def newest_run(results: DataFrame, where: Column | None = None) -> DataFrame:
    """The run id of the newest row (greatest run_ts, ties to the greatest run_id)."""
    r = results.filter(where) if where is not None else results
    return r.select("run_id", "run_ts").orderBy(C("run_ts").desc(), C("run_id").desc()).limit(1).select("run_id")


def latest_run_results(results: DataFrame, table: str = "green_taxi_clean") -> DataFrame:
    """All results of the newest run that touched ``table``."""
    run = newest_run(results, C("table_name") == table)
    return distinct_results(results.join(run, "run_id", "left_semi")).select("run_id", "table_name", "check_name", "status", "failed_rows", "total_rows")


def run_status_counts(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """Checks per table and status in one run (default: the newest run)."""
    run = newest_run(results) if run_id is None else results.sparkSession.createDataFrame([(run_id,)], "run_id string")
    return distinct_results(results.join(run, "run_id", "left_semi")).groupBy("table_name", "status").agg(F.count(F.lit(1)).alias("checks"))


def run_summary(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per run and layer: tables, checks and statuses, and the layer's overall verdict."""
    r = with_blocking(distinct_results(results), rules)
    g = r.groupBy("run_id", "layer").agg(
        F.max("run_ts").alias("run_ts"),
        F.count_distinct("table_name").cast("int").alias("tables_checked"),
        F.count_distinct("table_name", "check_name").cast("int").alias("checks_run"),
        F.count_if(C("status") == "PASS").cast("int").alias("checks_passed"),
        F.count_if(C("status") == "WARN").cast("int").alias("checks_warned"),
        F.count_if(C("status") == "FAIL").cast("int").alias("checks_failed"),
        F.count_if(C("blocking") & (C("status") == "FAIL")).alias("__blocking_failed"),
        F.count_if(F.coalesce(C("status") != "PASS", F.lit(True))).alias("__not_pass"),
    )
    overall = F.when(C("__blocking_failed") > 0, "FAIL").when(C("__not_pass") > 0, "WARN").otherwise("PASS")
    return g.select(
        "run_id", "layer", "run_ts", "tables_checked", "checks_run", "checks_passed", "checks_warned",
        "checks_failed", overall.alias("overall_status"),
    )


def layer_gate(results: DataFrame, rules: DataFrame, min_failures: int = 5, quarantine_limit: float = 5.0) -> DataFrame:
    """Per Bronze or Silver run: may the next layer proceed? The first matching reason wins."""
    r = with_blocking(distinct_results(results), rules).filter(C("layer").isin("bronze", "silver"))
    failed = C("status") == "FAIL"
    g = r.groupBy("run_id").agg(
        F.max("layer").alias("layer"),
        F.count_if(failed).alias("failed_checks"),
        F.count_if(failed & C("blocking")).alias("blocking_failed"),
        F.sort_array(F.collect_set(F.when(failed & C("blocking"), C("check_name")))).alias("blocking_names"),
        F.count_if((C("check_name") == "every_bronze_file_present") & failed).alias("__unprocessed"),
        F.count_if((C("check_name") == "quarantine_rate_within_limit") & (C("failed_pct") >= quarantine_limit)).alias("__quarantine"),
    )
    silver = C("layer") == "silver"
    verdict = (
        F.when(C("blocking_failed") > 0, "STOP_BLOCKING")
        .when(silver & (C("__unprocessed") > 0), "STOP_UNPROCESSED_FILE")
        .when(silver & (C("__quarantine") > 0), "STOP_QUARANTINE")
        .when(C("failed_checks") >= min_failures, "STOP_MANY_FAILURES")
        .otherwise("PROCEED")
    )
    return g.select("run_id", "layer", "failed_checks", "blocking_failed", "blocking_names", verdict.alias("verdict"))


def latest_rows(results: DataFrame) -> DataFrame:
    """All result rows at each layer's greatest run_ts (ties keep every run)."""
    return distinct_results(latest_per_group(results, ["layer"], "run_ts"))


def open_issues(results: DataFrame) -> DataFrame:
    """Non-passing checks of each layer's latest runs, worst first."""
    rows = latest_rows(results).filter(F.coalesce(C("status") != "PASS", F.lit(True)))
    return rows.select(
        "run_id", "layer", "table_name", "check_name", "status", "failed_rows", "failed_pct", "threshold_pct",
    ).orderBy(rank_of("status", STATUS_ORDER), C("failed_pct").desc_nulls_first(), "layer", "table_name", "check_name")


def integrity_report(results: DataFrame) -> DataFrame:
    """The at-rest integrity checks of the latest Gold runs by failed rows."""
    gold = latest_per_group(distinct_results(results).filter(C("layer") == "gold"), ["layer"], "run_ts")
    rows = gold.filter(C("check_category") == "at_rest_integrity")
    return rows.select("run_id", "check_name", "status", "failed_rows", "total_rows", "failed_pct").orderBy(
        C("failed_rows").desc_nulls_last(), "check_name"
    )


def layer_health(results: DataFrame, rules: DataFrame) -> DataFrame:
    """The latest run summary of each layer (ties kept)."""
    s = latest_per_group(run_summary(results, rules), ["layer"], "run_ts")
    return s.select("run_id", "layer", "run_ts", "checks_run", "checks_failed", "overall_status")


def inert_blockers(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Blocking rules whose (layer, check_name) no result ever produced."""
    seen = results.select("layer", "check_name").distinct()
    blocking = rules.filter(C("blocking"))
    return blocking.join(seen, ["layer", "check_name"], "left_anti").select("layer", "table_name", "check_name")


def basis_of(rationale: str | Column = "rationale") -> Column:
    """The bracketed tag a rationale starts with, compared without case; else ``untagged``."""
    r = F.lower(C(rationale) if isinstance(rationale, str) else rationale)
    expr = None
    for tag in BASIS_TAGS:
        cond = r.startswith(f"[{tag}]")
        expr = F.when(cond, tag) if expr is None else expr.when(cond, tag)
    return expr.otherwise("untagged")


def rule_basis(rules: DataFrame) -> DataFrame:
    """Rules per basis tag with their share of all rules (1 place)."""
    g = rules.groupBy(basis_of().alias("basis")).agg(F.count(F.lit(1)).alias("rules"))
    return g.select("basis", "rules", F.round(C("rules") * 100.0 / F.sum("rules").over(Window.partitionBy()), 1).alias("pct"))


def explain_issues(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Each open issue with its rule text and whether it blocks (NULL without a rule)."""
    issues = latest_rows(results).filter(F.coalesce(C("status") != "PASS", F.lit(True)))
    text = broadcast_checked(rule_flags(rules).select(*RULE_KEY, "rule_description", "blocking"))
    j = issues.join(text, RULE_KEY, "left")
    return j.select("run_id", "layer", "table_name", "check_name", "status", "failed_pct", "rule_description", "blocking")


def rule_drift(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Checks run but undocumented, documented but not run, or run with another threshold."""
    ran = latest_rows(results).select(*RULE_KEY, C("threshold_pct").alias("ran_threshold")).distinct()
    documented = rules.select(*RULE_KEY, C("threshold_pct").alias("rule_threshold")).distinct()
    ran_k = ran.select(*[C(k).alias(f"r_{k}") for k in RULE_KEY], "ran_threshold", F.lit(True).alias("__ran"))
    doc_k = documented.select(*[C(k).alias(f"d_{k}") for k in RULE_KEY], "rule_threshold", F.lit(True).alias("__doc"))
    cond = None
    for k in RULE_KEY:
        t = C(f"r_{k}") == C(f"d_{k}")
        cond = t if cond is None else cond & t
    j = ran_k.join(doc_k, cond, "full_outer")
    drift = (
        F.when(C("__doc").isNull(), "undocumented")
        .when(C("__ran").isNull(), "not_run")
        .when(~C("ran_threshold").eqNullSafe(C("rule_threshold")), "threshold_differs")
    )
    out = j.select(
        *[F.coalesce(C(f"r_{k}"), C(f"d_{k}")).alias(k) for k in RULE_KEY],
        drift.alias("drift"),
        "ran_threshold", "rule_threshold",
    )
    return out.filter(C("drift").isNotNull())


def list_rules(rules: DataFrame, default_threshold: float = 5.0) -> DataFrame:
    """The catalogue in layer and category order, flagging non-default thresholds."""
    return rules.select(
        "layer", "table_name", "check_category", "check_name", "threshold_pct", "blocking",
        (C("threshold_pct") != default_threshold).alias("non_default"),
    ).orderBy(rank_of("layer", LAYER_ORDER), rank_of("check_category", CATEGORY_ORDER), "table_name", "check_name")
