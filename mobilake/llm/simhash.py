"""Near-duplicate documents by SimHash, compared through tables of distances to pivots.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word shingles.
Equal fingerprints are merged first. Two fingerprints that differ in at most r bits agree in at
least m - r of m blocks, so fingerprints are grouped by every choice of that many blocks, and none
within reach is missed. Within a group, each one's distances to fixed pivot fingerprints are
tabulated. By the triangle inequality a pair whose distances to any pivot differ by more than r is
no match; only what is left is compared bit by bit.

A group gives links that join its members, never all pairs. A large group is split into chunks, and
every two chunks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty, written
from mobilake.llm.components import components

CHUNK = 256
BUFFER = 50_000
SHINGLES_AT_ONCE = 1 << 16
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 8, dtype=np.uint64)


def simhash(text: str, words: int) -> int:
    """The unsigned fingerprint of a text; 0 if it has no words."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found]).tolist()
    ends = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    ones, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        some = [hashed(joined[a:b], 42) for a, b in zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=False)]
        ones += np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's text as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([simhash(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def block_masks(n: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on one at least; with ``n``
    fingerprints, few others should."""
    for blocks in range(radius + 1, 13):
        if 64 // blocks * (blocks - radius) >= log2(max(n, 2)):
            break
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(x) for x in combinations(block, blocks - radius)]


def links_in_groups(group: np.ndarray, fp: np.ndarray, radius: int) -> np.ndarray:
    """Links (as places) that join all fingerprints within reach of each other in each group.

    Rows are ordered by group, then by distance to the first pivot. ``root`` knows what is joined
    already, so that a group of n gives fewer than n links.
    """
    table = np.bitwise_count(fp[:, None] ^ PIVOTS).astype(np.int16)
    root, out = np.arange(len(fp)), []
    left, step = np.arange(len(fp)), 1
    while True:
        left = left[left + step < len(fp)]
        left = left[(group[left] == group[left + step]) & (table[left + step, 0] - table[left, 0] <= radius)]
        if not len(left):
            return np.array(out, np.int64).reshape(-1, 2)
        a = left[root[left] != root[left + step]]
        a = a[np.abs(table[a] - table[a + step]).max(1, initial=0) <= radius]
        a = a[np.bitwise_count(fp[a] ^ fp[a + step]) <= radius]
        for x, y in zip(a.tolist(), (a + step).tolist(), strict=True):
            p, q = x, y
            while root[p] != p:
                p = root[p]
            while root[q] != q:
                q = root[q]
            if p != q:
                root[max(p, q)] = min(p, q)
                out.append((x, y))
        while len(a) and (up := root[root]).tolist() != root.tolist():
            root = up
        step += 1


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between different fingerprints that join all within ``radius`` bits."""
    masks = block_masks(distinct.count(), radius)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m))) for i, m in enumerate(masks)])
    keyed = distinct.select("fp", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count().filter("count > 1").select("key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: (c != own) | (F.col("chunks") == 1))
    met = keyed.join(sizes, "key").select("fp", "key", own.alias("own"), F.explode(others).alias("other"))
    grouped = met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("g"), "fp")
    first = int(PIVOTS[0])
    ordered = grouped.repartition("g").sortWithinPartitions("g", F.bit_count(F.col("fp").bitwiseXOR(F.lit(first - 2**64 if first >= 2**63 else first))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(g: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            found = fp[links_in_groups(g, fp.view(np.uint64), radius)]
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        g, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            g = np.concatenate([g, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy()])
            if len(g) > BUFFER:
                done = int(np.argmax(g == g[-1]))  # the last group may go on
                yield joined(g[:done], fp[:done])
                g, fp = g[done:], fp[done:]
        yield joined(g, fp)

    return ordered.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; component_id is the
    smallest id that links lead to, the row's own included. A NULL text counts as empty; texts
    without words have fingerprint 0. Rows with a NULL id take part but never name a component.
    """
    hashed = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = written(hashed.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    roots = components(links(distinct, radius)).withColumnRenamed("a", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.select("fp", "root").join(named, "root").select("fp", "component_id")
    return hashed.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of one row from each group of near duplicates: the one with the smallest id.

    Repeated rows count as one. In a group whose ids are all NULL, the smallest text hash decides.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("row"), text.alias("text"))
    hashed = written(fingerprints(rows, words, "row", "text"), "fingerprints")
    order = F.struct(F.col("doc_id.id").isNull().alias("none"), F.col("doc_id.id").alias("id"), F.col("doc_id.hash").alias("hash"))
    distinct = written(hashed.groupBy("fp").agg(F.min(order).alias("least")), "distinct")
    roots = components(links(distinct, radius)).withColumnRenamed("a", "fp")
    kept = distinct.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("least").alias("least"))
    chosen = kept.select(F.col("least.id").alias("__id"), F.col("least.hash").alias("__hash"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash"))
    marked = docs.withColumn("__row", F.struct(F.col(id_col), F.xxhash64(text)))
    return marked.join(chosen, same, "left_semi").dropDuplicates(["__row"]).drop("__row")
