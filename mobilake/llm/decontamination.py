"""Benchmark passages inside training documents.

A window of a document is as long as a benchmark item. Windows and items get a SimHash fingerprint
over their five-word shingles. Fingerprints are cut into one block more than the bits that may
differ, so any two within that distance share a block; windows meet items by equal blocks. What is
left is verified by the exact similarity of the shingles, weighted by how often they occur.

A window that could pass shares a shingle with its item. Fingerprints are therefore only made for
the windows that such a shared shingle lines up with an item, which loses none.

An item of fewer than five words is one shingle of its own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import run_hashes, small_side, text_or_empty, words, written

SHINGLE = 5
#: Texts that are 0.8 alike differ in about 10 of 64 bits; 20 are three deviations more.
RADIUS = 20
LEAST = 0.8


def simhash(hashes: Column) -> Column:
    """The majority of each bit over an array of 64-bit hashes."""
    ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
    bit = lambda b: F.when(2 * ones(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.array(*[F.lit(b) for b in range(64)]), F.lit(0).cast("long"), lambda fp, b: fp.bitwiseOR(bit(b)))


def blocks(fp: Column, radius: int) -> Column:
    """The fingerprint's blocks with their numbers, one more than ``radius``."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    part = lambda i, a, b: F.struct(F.lit(i).alias("block"), F.call_function("shiftrightunsigned", fp, F.lit(a)).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
    return F.array(*[part(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays, each element weighing as often as it occurs."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", radius: int = RADIUS, least: float = LEAST
) -> DataFrame:
    """(doc_id, text_hash, item_id, first_word, similarity): the best window of each document for each
    benchmark item that it holds.

    Case and punctuation don't matter. NULL texts hold nothing and items without words are never found;
    items of fewer than five words are found where all their words stand in a row. Repeated documents with equal text give one row for each item; rows that share an
    id but not the text are told apart by ``text_hash``. Without rows on either side the result is
    empty.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col("text")).withColumn("shingle", F.least(F.lit(SHINGLE), F.size(words(text_or_empty("text")))))
    short = [r["shingle"] for r in items.filter(F.col("shingle").between(1, SHINGLE - 1)).select("shingle").distinct().collect()]
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = [_held(rows, items.filter(F.col("shingle") == n), n, radius, least) for n in [SHINGLE, *sorted(short)]]
    return reduce(DataFrame.unionByName, found)


def _held(rows: DataFrame, benchmark: DataFrame, shingle: int, radius: int, least: float) -> DataFrame:
    """What ``contaminated`` returns, for items that are compared by shingles of one length."""
    runs = F.transform(run_hashes(words(text_or_empty("text")), shingle), lambda r: r["run"])
    items = written(benchmark.select("item_id", runs.alias("item")), "items")
    places = small_side(items.select("item_id", F.size("item").alias("length"), F.posexplode("item").alias("place", "run")))
    key = ["doc_id", "text_hash"]
    lined = rows.select(*key, F.inline(run_hashes(words(F.col("text")), shingle))).join(places, "run")
    starts = lined.select(*key, "item_id", "length", (F.col("at") - F.col("place")).alias("start")).distinct()
    wanted = starts.groupBy(*key).agg(F.collect_list(F.struct("item_id", "length", "start")).alias("windows"))
    w = wanted.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "windows")
    texts = rows.join(w, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))).select(*key, "windows", runs.alias("runs"))
    first = F.greatest(F.lit(0), F.least(F.col("start"), F.size("runs") - F.col("length")))
    windows = texts.select(*key, "runs", F.inline("windows")).select(*key, "item_id", first.alias("first_word"), F.slice("runs", first + 1, F.col("length")).alias("window")).distinct()
    marked = windows.withColumn("fp", simhash(F.col("window")))
    printed = items.withColumn("item_fp", simhash(F.col("item")))
    index = small_side(written(printed.select("item_id", "item", "item_fp", F.inline(blocks(F.col("item_fp"), radius))), "index"))
    met = marked.select("*", F.inline(blocks(F.col("fp"), radius))).join(index, ["item_id", "block", "bits"])
    near = met.filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius).dropDuplicates([*key, "item_id", "first_word"])
    alike = near.withColumn("similarity", similarity(F.col("window"), F.col("item"))).filter(F.col("similarity") >= least)
    best = alike.groupBy(*key, "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best"))
    return best.select(*key, "item_id", (-F.col("best.col2")).cast("long").alias("first_word"), F.col("best.similarity").alias("similarity"))
