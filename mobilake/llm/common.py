"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.session import run_folder

BROADCAST_ROWS = 200_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then start from stored files, so a lost executor costs no recomputation of what
    lies before and values that depend on task placement stay as they were first written.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has at most ``rows`` rows; else leave the
    join to the planner, which shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is named inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Lower-case words: letters and digits, with every character beyond ASCII taken as a letter."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def run_hashes(found: Column, length: int) -> Column:
    """(at, run) for every run of ``length`` words."""

    def hashed(found: Column) -> Column:
        run = lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(length), *[F.get(found, i + k) for k in range(length)]).alias("run"))
        return F.when(F.size(found) >= length, F.transform(F.sequence(F.lit(0), F.size(found) - length), run)).otherwise(F.array())

    return let(found, hashed)
