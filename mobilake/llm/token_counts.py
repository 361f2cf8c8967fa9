"""Token counts by a two-tier lookup on the map side.

The lengths of frequent words are broadcast as one table of bounded size. Words it lacks are
encoded in the worker and kept in that worker's cache. No word is ever shuffled: the frequent words
come from mergeable top-k sketches, one for each task, and the few words that groups of them name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty
from mobilake.llm.tokens import length_encoder


def frequent_words(docs: DataFrame, text_col: str, most: int) -> list[str]:
    """Up to ``most`` of the commonest space-separated words, counted over all texts.

    The sketches of n partitions are merged in about the square root of n groups, each in a task of its own.
    """
    group = F.floor(F.sqrt(F.spark_partition_id())).alias("group")
    found = docs.select(group, F.explode(F.split(text_or_empty(text_col), " ")).alias("w")).filter("w != ''")
    tops = found.groupBy("group").agg(F.expr(f"approx_top_k(w, {most}, {4 * most})").alias("top")).select(F.inline("top").alias("w", "n"))
    best = tops.groupBy("w").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "w").limit(most)
    return [r["w"] for r in best.collect()]


def count_tokens(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096, frequent: int = 20_000
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row, with a sentencepiece model file.

    ``over_limit`` says whether a text has more than ``limit`` tokens. A NULL text counts as empty
    and has no tokens; repeated rows are counted each, and an empty table gives an empty result.
    """
    common = frequent_words(docs, text_col, frequent)
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(common, map(len_of(model), common), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = length_encoder(model, table.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(sum, encode(texts)), pa.int64())], names=["doc_id", "n_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes")).alias("doc_id"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_tokens long")
    return counted.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def len_of(model: str):
    """A function giving the number of tokens of one word."""
    encoder = length_encoder(model, {})
    return lambda word: encoder.encode([word])[0]
