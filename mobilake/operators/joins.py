"""Joins: size-checked broadcasts, referential-integrity probes and history lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.session import stored

# Largest side, in rows, that is shipped to every executor instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven small; otherwise leave the join to the planner.

    The side is cached while its rows are counted, so a small side is computed once for the
    count, the broadcast and any later use. A larger side is released again and falls back to
    the shuffle join the optimizer picks; AQE may still broadcast it at run time.
    """
    cached = df.persist()
    n = cached.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """Store ``df`` in the shared folder and return it for a broadcast, or None if it is too large."""
    kept = stored(df, "side")
    return F.broadcast(kept) if kept.count() <= max_rows else None


def unmatched_flag(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str, count_nulls: bool) -> DataFrame:
    """Add a flag telling whether each child row's key has no parent.

    The parent is reduced to distinct keys first, so a repeated parent key cannot fan out rows.
    With ``count_nulls`` a NULL key counts as unmatched; otherwise it is not judged (NULL flag).
    """
    parents = parent.select(F.col(pk).alias(f"__p_{flag}")).filter(F.col(f"__p_{flag}").isNotNull()).distinct()
    parents = parents.withColumn(f"__hit_{flag}", F.lit(True))
    j = child.join(broadcast_checked(parents), child[fk] == F.col(f"__p_{flag}"), "left")
    miss = F.col(f"__hit_{flag}").isNull()
    value = miss if count_nulls else F.when(F.col(fk).isNotNull(), miss)
    return j.withColumn(flag, value).drop(f"__p_{flag}", f"__hit_{flag}")


def latest_per_group(history: DataFrame, group: Sequence[str], ts: str) -> DataFrame:
    """All rows at each group's greatest timestamp, ties kept."""
    latest = history.groupBy(*group).agg(F.max(ts).alias("__latest"))
    j = history.join(latest, list(group), "inner")
    return j.filter(F.col(ts) == F.col("__latest")).drop("__latest")


def missing_names(upstream: DataFrame, downstream: DataFrame, col: str) -> DataFrame:
    """Distinct names present upstream but absent downstream; NULLs compare equal."""
    up = upstream.select(col).distinct()
    down = downstream.select(F.col(col).alias("__d")).distinct()
    return up.join(down, up[col].eqNullSafe(down["__d"]), "left_anti")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side in one row (uncorrelated scalar subqueries).

    The frames are stacked with NULLs in each other's columns and folded by one aggregate, so
    no join is needed; column names must be distinct across frames.
    """
    cols = [(f, c) for f in frames for c in f.schema.fields]
    names = [c.name for _, c in cols]
    stackable = []
    for f in frames:
        own = set(f.columns)
        stackable.append(f.select(*[F.col(c.name) if c.name in own else F.lit(None).cast(c.dataType).alias(c.name) for _, c in cols]))
    out = stackable[0]
    for s in stackable[1:]:
        out = out.unionByName(s)
    return out.agg(*[F.max(n).alias(n) for n in names])
