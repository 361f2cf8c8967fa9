"""Document fingerprints: invertible Bloom lookup sketches over paragraph digests.

A text is cut into short paragraphs (lines, sentences within lines, and runs of at most 200
characters within those). Every distinct paragraph has a 64-bit digest whose low 24 bits check the
others. A sketch is a table of cells in three equal parts; each digest is added to one cell in each part,
and a cell keeps only how many digests it got and their XOR. Subtracting the sketches of two versions
cancels what they share. A cell left with a single digest gives that digest away; taking it
out of its other cells frees further ones (peeling), until all differing digests are known. If peeling gets
stuck, the versions are sketched again with more cells.

Cells are rows that one aggregate adds up, so a digest touches only its own three cells. All rows of a
text stay in one partition from the first sketch to the last peeled digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty, written

PARAGRAPH = r"[^\n.!?]{1,200}[\n.!?]*|[\n.!?]+"
CHECK_BITS = 0xFFFFFF
#: Cells in each third of the fingerprint that is returned, whatever the text's length.
SHOWN = 8
#: Cells in each third of a sketch to be peeled, for every digest of both versions, and at least so many more.
ROOM, MORE = 1.0, 6
#: Passes over the thirds. Sketches that need more count as stuck.
PASSES = 4


def _checked(digest: Column) -> Column:
    """Replace the low bits of a digest with a check value of the high ones."""
    high = digest.bitwiseAND(F.lit(~CHECK_BITS))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(CHECK_BITS)))


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text, in order of appearance; none for an empty text."""
    parts = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: _checked(F.xxhash64(p))))


def _cell(digest: Column, third: int, size: Column, salt: int) -> Column:
    """The digest's cell in one third of a table with ``size`` cells a third."""
    return F.pmod(F.xxhash64(digest, F.lit(3 * salt + third)), size) + third * size


def _summed(entries: DataFrame, *keys: str) -> DataFrame:
    """Cells from the digests added to and taken from them; those left empty are dropped."""
    return entries.groupBy(*keys).agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x")).filter("n <> 0 OR x <> 0")


def sketches(lists: DataFrame) -> DataFrame:
    """(id, version, sketch) for rows of (id, version, digests): the small sketch as text, cell by cell
    its number, count and XOR. Texts without paragraphs have an empty one."""
    one = lists.select("id", "version", F.explode("digests").alias("x"))
    size = F.lit(SHOWN).cast("long")
    added = F.array(*[F.struct(_cell(F.col("x"), t, size, 0).alias("cell"), F.lit(1).alias("n"), F.col("x").alias("x")) for t in range(3)])
    cells = _summed(one.select("id", "version", F.inline(added)), "id", "version", "cell")
    shown = F.struct("cell", F.concat_ws(":", F.hex("cell"), F.hex("n"), F.hex("x")).alias("text"))
    return cells.groupBy("id", "version").agg(F.lower(F.array_join(F.sort_array(F.collect_list(shown))["text"], " ")).alias("sketch"))


def _peeled(pairs: DataFrame, attempt: int, listed: bool) -> DataFrame:
    """(id, pair, found, n, stuck): the differing digests of each pair, recovered from its sketch.

    ``pairs`` has (id, pair, a, b) with the digests of both versions. If ``listed``, every digest has a row,
    with ``n`` 1 if it is of ``a`` and -1 if of ``b``; else ``n`` counts them in one row. A pair whose
    sketch can't be peeled has rows with ``stuck`` set.
    """
    size = F.ceil(F.lit(ROOM * 2**attempt) * (F.size("a") + F.size("b"))) + MORE * 2**attempt
    tagged = lambda c, n: F.transform(c, lambda x: F.struct(F.lit(n).alias("n"), x.alias("x")))
    one = pairs.select("id", "pair", size.alias("size"), F.inline(F.concat(tagged("a", 1), tagged("b", -1))))
    entry = lambda cell, n, x, found: F.struct(cell.alias("cell"), n.cast("long").alias("n"), x.alias("x"), found.cast("long").alias("found"))
    x, n, none, zero = F.col("x"), F.col("n"), F.lit(None), F.lit(0).cast("long")
    at = lambda t: _cell(x, t, F.col("size"), attempt)
    keys = ["id", "pair", "size", "cell", "found"]
    cells = _summed(one.select("id", "pair", "size", F.inline(F.array(*[entry(at(t), n, x, none) for t in range(3)]))), *keys)
    for step in range(3 * PASSES):
        # In one third every digest has one cell, so none is found twice.
        third = step % 3
        single = F.col("found").isNull() & (F.abs(n) == 1) & (x == _checked(x)) & (F.col("cell") == at(third))
        kept = entry(F.lit(-1).cast("long"), n, zero, x) if listed else entry(F.lit(-1).cast("long"), F.abs(n), zero, zero)
        freed = F.array(kept, *[entry(at(t), -n, x, none) for t in range(3) if t != third])
        cells = _summed(cells.select("id", "pair", "size", F.inline(F.when(single, freed).otherwise(F.array(entry(F.col("cell"), n, x, F.col("found")))))), *keys)
    return cells.select("id", "pair", "found", "n", F.col("found").isNull().alias("stuck"))


def differing(pairs: DataFrame, listed: bool = True) -> DataFrame:
    """(id, pair, found, n): the paragraph digests that only one version of a pair holds, for rows of
    (id, pair, a, b) with the digests of both.

    ``n`` is 1 for a digest of ``a`` and -1 for one of ``b``. If not ``listed``, a pair has one row
    with their number, or none if nothing differs. Stuck pairs are sketched again, with twice the cells, until none is.
    """
    done, attempt = [], 0
    while True:
        found = written(_peeled(pairs.repartition("id"), attempt, listed), "differing")
        stuck = found.filter("stuck").select("id", "pair").distinct()
        if stuck.isEmpty():
            return reduce(DataFrame.unionByName, [*done, found.select("id", "pair", "found", "n")])
        done.append(found.join(stuck, ["id", "pair"], "left_anti").select("id", "pair", "found", "n"))
        pairs, attempt = pairs.join(stuck, ["id", "pair"], "left_semi"), attempt + 1


def compare(docs: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Fingerprint each row's ``text`` and its ``others``, and tell how alike they are.

    Text columns are replaced by their fingerprints, and ``near_<other>`` is added for each other text: shared
    paragraphs over all paragraphs of both, which follows from the digests recovered by subtracting their
    sketches; 1 for two texts without paragraphs. Fingerprints are small sketches of a fixed size, so two of
    them alone give the differing digests only up to about a dozen. NULL texts count as empty, every row stands for itself, and an
    empty table gives an empty result.
    """
    texts = [text, *others]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in texts]
    lists = written(docs.select(F.struct(*rest).alias("row"), F.array(*[digests(text_or_empty(c)) for c in texts]).alias("lists")).withColumn("id", F.monotonically_increasing_id()), "digests")
    prints = sketches(lists.select("id", F.posexplode("lists").alias("version", "digests")).repartition("id"))
    printed = prints.groupBy("id").agg(*[F.max(F.when(F.col("version") == i, F.col("sketch"))).alias(f"print{i}") for i in range(len(texts))])
    pair = lambda i: F.struct(F.lit(i).alias("pair"), F.get("lists", F.lit(0)).alias("a"), F.get("lists", F.lit(i)).alias("b"))
    apart = differing(lists.select("id", F.inline(F.array(*[pair(i) for i in range(1, len(texts))]))), listed=False)
    counted = apart.groupBy("id").agg(*[F.sum(F.when(F.col("pair") == i, F.col("n"))).alias(f"apart{i}") for i in range(1, len(texts))])

    def near(i: int) -> Column:
        total, difference = F.size(F.get("lists", F.lit(0))) + F.size(F.get("lists", F.lit(i))), F.coalesce(f"apart{i}", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - difference) / (total + difference)).cast("double").alias(f"near_{texts[i]}")

    whole = lists.join(printed, "id", "left").join(counted, "id", "left")
    return whole.select("row.*", *[F.coalesce(f"print{i}", F.lit("")).alias(c) for i, c in enumerate(texts)], *[near(i) for i in range(1, len(texts))])
