"""Profiling: null counts, key cardinality, duplicates, value frequencies, coverage and extremes.

Each profile is one aggregate (or a two-level aggregate for duplicates), so a scan reads the
table once and only the columns the profile needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: the row count and the rows where that column is NULL."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)", "__rows as row_count").select(
        "column_name", "row_count", "null_count"
    )


def key_cardinality(df: DataFrame, key: str, label: str) -> DataFrame:
    """Rows, distinct non-NULL keys and NULL keys of one table."""
    return df.agg(
        F.lit(label).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key values (NULL one value) that occur in more than one row, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per raw value (NULL a value) of each column, stacked as (column_name, value, rows)."""
    out = None
    for c in cols:
        part = df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(c).alias("column_name"), "value", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def surplus_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Groups on the key (NULLs grouped together), repeated groups and the sum of n - 1."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return g.agg(
        F.count(F.lit(1)).alias("key_groups"),
        F.count_if(F.col("__n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def shared_labels(df: DataFrame, label: str, id_col: str, exclude: Sequence[int] = ()) -> DataFrame:
    """Labels held by more than one row, with the sorted ids holding them."""
    rows = df.filter(~F.col(id_col).isin(*exclude)) if exclude else df
    g = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list(id_col)).alias(f"{id_col}s"))
    return g.filter(F.col("rows") > 1)


def covered_months(df: DataFrame, ts: str, min_days: int = 2) -> DataFrame:
    """UTC months with readings on at least ``min_days`` distinct days, with days and rows."""
    g = df.filter(F.col(ts).isNotNull()).groupBy(F.date_format(ts, "yyyy-MM").alias("month")).agg(
        F.count_distinct(F.to_date(ts)).alias("days"),
        F.count(F.lit(1)).alias("hours"),
    )
    return g.filter(F.col("days") >= min_days)


def missing_days(df: DataFrame, ts: str, min_days: int = 2) -> DataFrame:
    """Days of covered months that have no row: each covered month expanded to its days."""
    months = covered_months(df, ts, min_days).select(F.to_date(F.concat("month", F.lit("-01"))).alias("m"))
    days = months.select(F.explode(F.sequence("m", F.last_day("m"))).alias("missing_day"))
    present = df.filter(F.col(ts).isNotNull()).select(F.to_date(ts).alias("__d")).distinct()
    return days.join(present, days["missing_day"] == present["__d"], "left_anti")


def time_coverage(df: DataFrame, ts: str, min_days: int = 2) -> DataFrame:
    """Per UTC month with rows: covered or not, rows, stray rows and missing days."""
    rows = df.filter(F.col(ts).isNotNull())
    per_month = rows.groupBy(F.date_format(ts, "yyyy-MM").alias("month")).agg(
        F.count_distinct(F.to_date(ts)).alias("days"),
        F.count(F.lit(1)).alias("hours"),
    )
    gaps = missing_days(rows, ts, min_days).groupBy(F.date_format("missing_day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("gap_days")
    )
    j = per_month.join(gaps, "month", "left")
    covered = F.col("days") >= min_days
    return j.select(
        "month",
        covered.alias("covered"),
        "hours",
        F.when(covered, F.lit(0)).otherwise(F.col("hours")).cast("bigint").alias("stray_hours"),
        F.when(covered, F.coalesce(F.col("gap_days"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("missing_days"),
    )


def status_breakdown(df: DataFrame, status: str = "dq_status", amount: str = "total_amount") -> DataFrame:
    """Rows, share of all rows (3 places) and summed amount (2 places) per status."""
    g = df.groupBy(status).agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(F.sum(F.col(amount).cast("decimal(20,2)")), 2).cast("double").alias("revenue"),
    )
    share = F.round(F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy()), 3)
    return g.select(status, "trips", share.alias("share_pct"), "revenue")


def distinct_sample(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """The ``n`` smallest distinct non-NULL values in binary order, ranked from 1."""
    vals = df.select(col).filter(F.col(col).isNotNull()).distinct()
    order = F.col(col).cast("binary")
    top = vals.orderBy(order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("rank"), F.col(col).alias(col)).orderBy("rank")


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order``."""
    return df.orderBy(*order).limit(n)


def approx_quantiles(df: DataFrame, measures: dict[str, Column], ps: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per measure (rank error at most n / accuracy), one row per p."""
    aggs = [F.percentile_approx(expr, list(ps), accuracy).alias(name) for name, expr in measures.items()]
    wide = df.agg(*aggs)
    out = None
    for name in measures:
        part = wide.select(F.lit(name).alias("measure"), F.posexplode(F.col(name)).alias("__i", "value"))
        part = part.select("measure", F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("__i") + 1).alias("p"), F.col("value").cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_key_cardinality(df: DataFrame, keys: Sequence[str], rsd: float = 0.005) -> DataFrame:
    """Exact rows, estimated distinct keys (NULL a value) and the implied duplicate share."""
    # Hashing skips NULL fields, so (NULL, 5) and (5, NULL) would collide; the NULL flags keep
    # the positions apart.
    key = F.struct(*[F.col(k).isNull().alias(f"__null_{i}") for i, k in enumerate(keys)], *[F.col(k) for k in keys])
    g = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("keys"),
    )
    return g.withColumn("duplicate_share", 1 - F.col("keys") / F.col("rows"))
