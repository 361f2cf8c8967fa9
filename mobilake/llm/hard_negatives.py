"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Vectors are scored by the inner product of their components times 256, rounded down, so scores are exact
integers. Most rows needn't be scored for an anchor. Every row stores its angles to some reference
directions; by the triangle inequality two vectors are at least as far apart as their angles to any
direction differ, and at most as far as these add up. That gives an interval for the cosine and, with the norms, for
the score. Rows lie in windows of similar angles, and a window is only scored for the anchors whose
wanted scores overlap its interval.

Each task holds a bounded part of the rows and reads the anchors from the shared folder in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.common import written
from mobilake.llm.files import batches_of
from mobilake.session import run_folder

SCALE = 256
#: Rows that reference directions are chosen from, those with the smallest hashes. This decides how
#: much is passed over unscored, never what is found.
SAMPLED = 4_096
DIRECTIONS = 32
WINDOW = 512
ANCHORS_AT_ONCE = 1_024
#: Numbers that the rows held by a task have together.
HELD = 16_000_000
#: Longest vector, after scaling, whose scores surely fit 64 bits.
LONGEST = 2.0**31
EXACT = 2.0**53


def prepared(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, *more: Column) -> DataFrame:
    """Scaled vectors of the rows that take part, all filled up with zeros to the longest one's length."""
    held = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    # A comparison with NULL is NULL, and NaN counts as larger than any number.
    held = held.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    held = held.filter(F.col("vector").isNotNull()).withColumn("vector", F.transform("vector", lambda x: F.call_function("floor", x * SCALE).cast("double")))
    held = held.filter(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) < LONGEST**2)
    length = held.agg(F.max(F.size("vector"))).first()[0] or 0
    return held.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))))


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of rows that lie far from each other, found one after the other."""
    norms = np.linalg.norm(sample, axis=1) if sample.size else np.zeros(len(sample))
    unit = sample[norms > 0] / norms[norms > 0, None]
    if not len(unit):
        return np.zeros((0, sample.shape[1]))
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(DIRECTIONS, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


@dataclass
class Rows:
    """Rows with their norms and angles to the reference directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, directions: np.ndarray) -> Rows:
        vectors = batch.column(2).combine_chunks() if isinstance(batch, pa.Table) else batch.column(2)
        vectors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        norms = np.linalg.norm(vectors, axis=1)
        return cls(batch.column(0).to_numpy(), batch.column(1).to_numpy(), vectors, norms, angles(vectors, norms, directions))

    def take(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at], self.norms[at], self.angles[at])


def windows(rows: Rows) -> list[Rows]:
    """The rows in windows of similar angles: by their nearest direction, then by the angle to it."""
    if rows.angles.shape[1]:
        rows = rows.take(np.lexsort((rows.angles.min(1), rows.angles.argmin(1))))
    return [rows.take(slice(at, at + WINDOW)) for at in range(0, len(rows.ids), WINDOW)]


def score_bounds(anchors: Rows, window: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Scores between which all products of an anchor with the window's rows lie, with room for rounding."""
    near, far = np.zeros(len(anchors.ids)), np.full(len(anchors.ids), np.pi)
    if window.angles.shape[1]:
        least, most = window.angles.min(0), window.angles.max(0)
        near = np.maximum(np.maximum(least - anchors.angles, anchors.angles - most).max(1), 0)
        longest = np.where(anchors.angles + least >= np.pi, 2 * np.pi - anchors.angles - least, np.minimum(anchors.angles + most, np.pi))
        far = longest.min(1)
    short, long = window.norms.min(), window.norms.max()
    high, low = np.cos(near), np.cos(far)
    room = 1 + 1e-6 * anchors.norms * long
    return anchors.norms * np.where(low < 0, long, short) * low - room, anchors.norms * np.where(high < 0, short, long) * high + room


def products(a: Rows, b: Rows) -> np.ndarray:
    """Exact integer inner products."""
    if a.norms.max() * b.norms.max() < EXACT:
        return (a.vectors @ b.vectors.T).astype(np.int64)
    return a.vectors.astype(np.int64) @ b.vectors.astype(np.int64).T


def search(anchors: Rows, of: np.ndarray, low: np.ndarray, high: np.ndarray, parts: list[Rows], k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(aim, vec_id, score): for every aim the ``k`` best rows with scores from ``low`` to ``high``.

    ``of`` is the anchor each aim belongs to. Rows have the anchor's label or, if not ``same_label``, another.
    """
    aim, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    low = low.copy()
    for part in parts:
        least, most = score_bounds(anchors, part)
        at = np.flatnonzero((most[of] >= low) & (least[of] <= high))
        if not len(at):
            continue
        scored, place = np.unique(of[at], return_inverse=True)
        some = anchors.take(scored)
        got = products(some, part)
        right = (some.labels[:, None] == part.labels[None, :]) == same_label
        if same_label:
            right &= some.ids[:, None] != part.ids[None, :]
        got_each = got[place]
        found, row = np.nonzero(right[place] & (got_each >= low[at, None]) & (got_each <= high[at, None]))
        if not len(found):
            continue
        aim, ids, scores = np.append(aim, at[found]), np.append(ids, part.ids[row]), np.append(scores, got_each[found, row])
        order = np.lexsort((ids, -scores, aim))
        aim, ids, scores = aim[order], ids[order], scores[order]
        rank = np.arange(len(aim)) - np.searchsorted(aim, aim)
        keep = rank < k
        full = rank == k - 1
        low[aim[full]] = np.maximum(low[aim[full]], scores[full])
        aim, ids, scores = aim[keep], ids[keep], scores[keep]
    return aim, ids, scores


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches into tables of bounded size."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += len(batch.column(2).flatten())
        if size >= HELD:
            yield pa.Table.from_batches(some)
            some, size = [], 0
    if some and sum(map(len, some)):
        yield pa.Table.from_batches(some)


def mine(
    vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, least_share: int = 30, most_share: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels within a band of scores.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. Negatives
    score from ``least_share`` to ``most_share`` percent of the positive. Equal scores go by ascending id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a NULL id, label, vector or component, an infinite or NaN component, or a norm from
    2^31 on after scaling take no part. Shorter vectors count as filled up with zeros. Rows
    that repeat an id are candidates of their own, while an id is an anchor only once, with its smallest label and
    vector. Without anchors, positives or negatives in the band there are no rows.
    """
    spark = vectors.sparkSession
    rows = written(prepared(vectors, id_col, vector_col, label_col, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    anchors = rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")
    anchor_folder, aim_folder = run_folder(spark, "anchors"), run_folder(spark, "positives")
    anchors.write.parquet(anchor_folder)
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLED).collect()  # bounded by SAMPLED
    directions = reference_directions(np.array([r[0] for r in sample], np.float64).reshape(len(sample), len(sample[0][0]) if sample else 0))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _held(batches):
            parts = windows(Rows.of(table, directions))
            for batch in batches_of(anchor_folder, ANCHORS_AT_ONCE):
                some = Rows.of(batch, directions)
                every = np.arange(len(some.ids))
                aim, ids, scores = search(some, every, np.full(len(every), -(2**62)), np.full(len(every), 2**62), parts, positives, True)
                yield pa.RecordBatch.from_pydict({"anchor_id": some.ids[aim], "positive_id": ids, "positive_score": scores})

    candidates = rows.select("vec_id", "label", "vector")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = candidates.mapInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    lists = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
    aims = spark.read.parquet(anchor_folder).join(lists, F.col("vec_id") == F.col("anchor_id"))
    aims.select("vec_id", "label", "vector", F.col("p.positive_id").alias("ids"), F.col("p.positive_score").alias("scores")).write.parquet(aim_folder)

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _held(batches):
            parts = windows(Rows.of(table, directions))
            for batch in batches_of(aim_folder, ANCHORS_AT_ONCE):
                some = Rows.of(batch, directions)
                offsets = batch.column(3).offsets.to_numpy()
                of, place = np.repeat(np.arange(len(batch)), np.diff(offsets)), np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
                known, score = batch.column(3).flatten().to_numpy(), batch.column(4).flatten().to_numpy()
                low = np.array([-(-least_share * s // 100) for s in score.tolist()], np.int64)
                high = np.array([most_share * s // 100 for s in score.tolist()], np.int64)
                aim, ids, scores = search(some, of, low, high, parts, negatives, False)
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": some.ids[of[aim]], "place": place[aim], "positive_id": known[aim], "positive_score": score[aim], "negative_id": ids, "negative_score": scores,
                })

    mined = candidates.mapInArrow(find_negatives, "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
