"""Row rules: tag each row with the issues it has and classify it PASS, WARN or FAIL.

A rule is a predicate on one row. A NULL predicate fires nothing, so a rule that must catch
missing values tests for them itself. Issues are kept as an ordered array of messages
``SEVERITY: field: text``; the status follows from the array alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
STATUSES = [PASS, WARN, FAIL]


@dataclass(frozen=True)
class RowRule:
    number: int
    severity: str  # FAIL or WARN
    field: str
    text: str
    fires: Callable[[], Column]

    @property
    def message(self) -> str:
        return f"{self.severity}: {self.field}: {self.text}"


def rule_mask(rules: Sequence[RowRule]) -> Column:
    """An integer with bit ``number - 1`` set for every rule the row fires (plain codegen'd
    arithmetic; a NULL predicate sets nothing)."""
    out = None
    for r in rules:
        bit = F.when(r.fires(), F.lit(1 << (r.number - 1))).otherwise(F.lit(0))
        out = bit if out is None else out.bitwiseOR(bit)
    return out


def _fired(mask: Column, r: RowRule) -> Column:
    return mask.bitwiseAND(F.lit(1 << (r.number - 1))) != 0


def tag_issues(df: DataFrame, rules: Sequence[RowRule], issues: str = "qc_error_descriptions",
               fired: str | None = None, mask: str = "__rule_mask") -> DataFrame:
    """Add the ordered issue messages (and optionally the fired rule numbers) of each row.

    The rules are evaluated once into a bit mask; the arrays are assembled only for rows that
    fired something, so clean rows cost a few integer operations.
    """
    out = df.withColumn(mask, rule_mask(rules))
    m = F.col(mask)
    clean = m == 0
    cols = {issues: F.when(clean, F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*[F.when(_fired(m, r), F.lit(r.message)) for r in rules])))}
    if fired:
        cols[fired] = F.when(clean, F.array().cast("array<int>")).otherwise(
            F.array_compact(F.array(*[F.when(_fired(m, r), F.lit(r.number)) for r in rules])))
    return out.withColumns(cols)


def status_from_mask(mask: str | Column, rules: Sequence[RowRule]) -> Column:
    """FAIL when a FAIL rule fired, PASS without fired rules, else WARN.

    The few FAIL rules are tested by themselves. A filter on the status is moved to where the rows are read,
    and repeats what the status is made of; with the whole mask in it twice, it grew too long to be compiled.
    """
    m = F.col(mask) if isinstance(mask, str) else mask
    failed = rule_mask([r for r in rules if r.severity == FAIL]) != 0
    return F.when(failed, F.lit(FAIL)).otherwise(F.when(m == 0, F.lit(PASS)).otherwise(F.lit(WARN)))


def status_of(issues: str | Column = "qc_error_descriptions") -> Column:
    """PASS without issues, FAIL with any ``FAIL:`` issue, else WARN."""
    arr = F.col(issues) if isinstance(issues, str) else issues
    return (
        F.when(F.size(arr) == 0, F.lit(PASS))
        .when(F.exists(arr, lambda x: x.startswith("FAIL:")), F.lit(FAIL))
        .otherwise(F.lit(WARN))
    )


def classify(df: DataFrame, issues: str = "qc_error_descriptions", status: str = "dq_status") -> DataFrame:
    """Add the status that follows from each row's issue list."""
    return df.withColumn(status, status_of(issues))


def valid_rows(df: DataFrame, status: str = "dq_status") -> DataFrame:
    """Rows fit for the next layer: PASS and WARN.

    A pattern, unlike a list, is settled beforehand for each status that a rule leads to, so where the
    status is derived, only the FAIL rules are left to test.
    """
    return df.filter(F.col(status).rlike(rf"\A({PASS}|{WARN})\z"))


def quarantined_rows(df: DataFrame, status: str = "dq_status", issues: str = "qc_error_descriptions") -> DataFrame:
    """FAIL rows with their failing reasons and how many there are."""
    reasons = F.filter(F.col(issues), lambda x: x.startswith("FAIL:"))
    return (
        df.filter(F.col(status) == FAIL)
        .withColumn("fail_reasons", reasons)
        .withColumn("fail_count", F.size("fail_reasons"))
    )


def unclassified_rows(df: DataFrame, status: str = "dq_status") -> DataFrame:
    """Rows whose status is missing or not one of the three; should be empty."""
    return df.filter(F.col(status).isNull() | ~F.col(status).isin(*STATUSES))
