"""Packing documents into fixed-length training sequences.

Each document is tokenized, ended with an end id and cut into pieces no longer than a sequence.
Only the histogram of piece lengths, at most one count per possible length, decides the packing:
lengths are placed longest first, each into the emptiest kind of pack that still has room
(shortest-pack-first), and the counts of the packing patterns are updated. Pieces then find their
place by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty, written
from mobilake.llm.tokens import id_encoder

SALTS = 256
PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def cut(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """One row for each piece of each document: where it starts, its length and its ids' crc32."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for k, got in enumerate(encode(batch.column(1).to_pylist())):
                ids = b"".join([*got, end])
                n = len(ids) // 4
                for at in range(0, n, size):
                    part = ids[4 * at : 4 * (at + size)]
                    row.append(k), start.append(at), length.append(len(part) // 4), crc.append(zlib.crc32(part)), total.append(n)
            longs = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *longs], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(pieces, PIECES.format(id=rows.schema["doc_id"].dataType.simpleString()))


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many packs, their lengths) so that every counted length is placed once.

    Lengths are taken longest first. ``room`` keeps, for each remaining space, the patterns that
    have it; each length goes to the patterns with the most space, which are the shortest packs.
    """
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        fresh: list[tuple[int, tuple[int, ...]]] = []
        while left:
            space = max((s for s, p in room.items() if s >= length and p), default=0)
            if not space:
                each = size // length
                fresh += [(left // each, (length,) * each)] if left >= each else []
                fresh += [(1, (length,) * (left % each))] if left % each else []
                break
            n, pattern = room[space].pop()
            fits = min(space // length, max(1, left // n))
            used = min(n, left // fits)
            if used < n:
                room[space].append((n - used, pattern))
            fresh.append((used, pattern + (length,) * fits))
            left -= used * fits
        for n, pattern in fresh:
            room.setdefault(size - sum(pattern), []).append((n, pattern))
    return [x for same in room.values() for x in same]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, ...]]:
    """(length, first rank, end rank, pieces of that length in a pack, first pack, offset of the
    first of them): which ranks of a length go to which packs."""
    out, pack, rank = [], 0, {}
    for n, lengths in patterns:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            first = rank.get(length, 0)
            rank[length] = first + n * each
            out.append((length, first, rank[length], each, pack, offset))
            offset += length * each
        pack += n
    return out


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, with the work of a frequent length split."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32"))
    return salted.withColumn("inside", inside).join(offsets, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("inside") - 1)


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A NULL or empty text has one piece, its end id. Repeated rows are packed each. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    pieces = written(cut(docs, tokenizer, end_id, size, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = slots(pack_histogram(counts, size))
    table = spark.createDataFrame(places, "length long, low long, high long, each long, pack long, first long")
    numbered = ranked(pieces)
    p = F.broadcast(table.withColumnRenamed("length", "of"))
    placed = numbered.join(p, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    at = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("pack") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("first") + at % F.col("each") * F.col("length")).alias("offset"),
    )
