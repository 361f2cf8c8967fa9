"""Keep one row per key.

Every variant is a hash aggregate that keeps the greatest row by an ordering struct, never a
window over the whole group: the aggregate combines partially before the shuffle, so a key
holding a third of all rows still costs one small record per task, and the winner is fully
determined because every column takes part in the ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.functions.columns import col
from mobilake.operators.joins import broadcast_if_small


def _keep_max(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else f"__key{i}" for i, k in enumerate(keys)]
    rest = [c for c in df.columns if c not in key_names]
    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    grouped = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, key_names)]).agg(F.max(ordered).alias("__w"))
    out = grouped.select(*[F.col(n) for n in key_names if n in df.columns], *[F.col(f"__w.{c}") for c in rest])
    return out.select(*df.columns)


def keep_best(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per key (NULLs equal): the greatest ``by`` values win, NULL lowest."""
    return _keep_max(df, keys, [F.col(c) for c in by])


def _repeated_hashes(df: DataFrame, keys: Sequence[str | Column]) -> tuple[Column, DataFrame | None]:
    """A 64-bit hash of the key and, for a broadcast, its values that several rows share; None if too many are."""
    digest = F.xxhash64(*[col(k) for k in keys])
    return digest, broadcast_if_small(df.groupBy(digest.alias("__hash")).count().filter("count > 1").select("__hash"))


def rows_with_company(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` without most rows that are the only ones of their key (NULLs equal), to group fewer of them.

    Single rows stay where their hash is another key's too, or where too many hashes repeat to broadcast them.
    """
    digest, known = _repeated_hashes(df, keys)
    return df if known is None else df.withColumn("__hash", digest).join(known, "__hash", "left_semi").select(*df.columns)


def keep_best_of_few(df: DataFrame, keys: Sequence[str], by: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None = None,
                     hashed: Sequence[str | Column] | None = None) -> DataFrame:
    """``keep_best`` for wide rows whose keys seldom repeat.

    A first pass counts a 64-bit hash of each key. Rows whose hash occurs once are the only ones of their
    key and are neither sorted nor shuffled; only the others compete. Where too many hashes repeat to
    broadcast them, all rows compete.

    ``prepare`` makes each row what it is kept as. It runs after single and repeated keys are told apart, so
    no row is prepared twice; ``hashed`` then gives the prepared keys as expressions over ``df``.
    """
    prepare = prepare or (lambda rows: rows)
    digest, known = _repeated_hashes(df, hashed or keys)
    if known is None:
        return keep_best(prepare(df), keys, by)
    marked = df.withColumn("__hash", digest)
    single = prepare(marked.join(known, "__hash", "left_anti").select(*df.columns))
    several = prepare(marked.join(known, "__hash", "left_semi").select(*df.columns))
    return single.unionByName(keep_best(several, keys, by))


def keep_latest(df: DataFrame, keys: Sequence[str], loaded_at: str) -> DataFrame:
    """One row per key: the newest load wins."""
    return _keep_max(df, keys, [F.col(loaded_at)])


def keep_by_hash(df: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key, independent of input order: the greatest SHA-256 of the payload wins.

    The payload is the JSON object of the named text fields, without spaces, NULL fields omitted.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in payload])), 256)
    return _keep_max(df, keys, [digest])


def one_per_bucket(df: DataFrame, bucket: Column, bucket_name: str, order: Sequence[Column]) -> DataFrame:
    """One row per derived bucket (an hour, a day) by the given ordering, greatest first."""
    with_bucket = df.withColumn(bucket_name, bucket)
    return _keep_max(with_bucket, [bucket_name], order)
