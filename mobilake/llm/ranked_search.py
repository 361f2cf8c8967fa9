"""Ranked lexical search: the best documents for every query text, without scoring them all.

A term is a run of letters, digits, underscores and characters beyond ASCII, with A-Z lower-cased. Its
weight grows with its rarity; within a document it counts by how often it occurs, less in long ones.

Documents are read once and stored as postings of the terms that queries use. Each task then joins
the postings it reads into indexes of some thousand documents. Within an index every posting list has a
sparse table of range maxima, so the greatest impact of a term among any stretch of documents takes
one lookup. The maxima of a query's terms add up to a bound for the stretch. The search opens the
stretches with the highest bounds first, scores the document of greatest impact in each and goes on
with what lies left and right of it, until no bound reaches the scores already found.

Queries are handled in blocks of bounded size. Tasks pass on only their best documents for each query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.common import written

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}
#: Characters of query texts that one block holds, about; a longer single query is a block by itself.
BLOCK_CHARS = 5_000_000
INDEX_DOCS = 8_192
INDEX_POSTINGS = 2_000_000
#: Stretches opened at once.
OPENED = 64
CACHED_WORDS = 500_000
PLACE_BITS = 13


def terms(text: str | None) -> list[str]:
    return TERM.findall(text.translate(A_TO_Z)) if text else []


class _Numbers(dict):
    """Numbers of the terms that queries use, by the word as written; -1 for all others."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = number = self.numbers.get(word.translate(A_TO_Z), -1)
        return number


def postings(docs: DataFrame, numbers: dict[str, int], id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, terms, times): a document's length in terms, and the queries' terms it holds with how
    often each occurs. Documents without any term are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _Numbers(numbers).__getitem__
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lengths, found, times, ends = [], [], [], [0]
                for text in batch.column(1).to_pylist():
                    held = TERM.findall(text) if text else []
                    counts = Counter(map(look_up, held))
                    counts.pop(-1, None)
                    lengths.append(len(held))
                    found += counts.keys()
                    times += counts.values()
                    ends.append(len(found))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                ], names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>").filter("n > 0")


class Index:
    """Posting lists of up to ``INDEX_DOCS`` documents with range maxima of their impacts.

    ``doc_ids`` are ascending; ``term``, ``place`` (of the document) and ``impact`` describe postings.
    """

    def __init__(self, doc_ids: np.ndarray, term: np.ndarray, place: np.ndarray, impact: np.ndarray):
        key = (term.astype(np.int64) << PLACE_BITS) | place
        order = np.argsort(key, kind="stable")
        self.doc_ids, self.keys, self.impacts = doc_ids, np.append(key[order], np.iinfo(np.int64).max), np.append(impact[order], 0)
        # An entry holds an impact and, in its low bits, the document it belongs to.
        maxima = [(self.impacts << PLACE_BITS) | (self.keys & ((1 << PLACE_BITS) - 1))]
        step = 1
        while step < min(len(doc_ids), len(key)):
            longer = maxima[-1].copy()
            np.maximum(longer[:-step], longer[step:], out=longer[:-step])
            maxima.append(longer)
            step *= 2
        self.maxima = np.stack(maxima)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest entry between ``start`` and ``end`` in the postings; 0 for an empty range."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        return np.where(size > 0, np.maximum(self.maxima[level, start], self.maxima[level, np.maximum(end - (1 << level), 0)]), 0)

    def search(self, wanted: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge this index's documents into ``best``: scores and ids of at most ``k`` documents, best first.

        ``wanted`` are the query's terms and ``times`` how often it holds each.
        """
        first = wanted.astype(np.int64) << PLACE_BITS
        scores, ids = best
        least = scores[-1] if len(scores) == k else 1

        def bounded(start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
            """Stretches, as ranges in each term's list, whose bound reaches the scores found so far."""
            top = self.greatest(start, end)
            parts = (top >> PLACE_BITS) * times
            bound = parts.sum(1)
            split = top[np.arange(len(top)), parts.argmax(1)] & ((1 << PLACE_BITS) - 1)
            return [x[bound >= least] for x in (bound, start, end, split)]

        open_ = bounded(np.searchsorted(self.keys, first)[None, :], np.searchsorted(self.keys, first + (1 << PLACE_BITS))[None, :])
        while len(open_[0]):
            later = None
            if len(open_[0]) > OPENED:
                order = np.argpartition(-open_[0], OPENED)
                later, open_ = [x[order[OPENED:]] for x in open_], [x[order[:OPENED]] for x in open_]
            _, start, end, split = open_
            at_split = first[None, :] | split[:, None]
            middle = np.searchsorted(self.keys, at_split)
            holds = self.keys[middle] == at_split
            score = (np.where(holds, self.impacts[middle], 0) * times).sum(1)
            good = score >= least
            if good.any():
                scores, ids = np.append(scores, score[good]), np.append(ids, self.doc_ids[split[good]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                least = scores[-1] if len(scores) == k else 1
            open_ = bounded(np.concatenate([start, middle + holds]), np.concatenate([middle, end]))
            if later:
                still = later[0] >= least
                open_ = [np.concatenate([a, b[still]]) for a, b in zip(open_, later, strict=True)]
        return scores, ids


def _indexes(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Index]:
    """Join stored postings into indexes, with each posting's impact on a score."""

    def built(parts: list[pa.RecordBatch]) -> Index:
        rows = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
        n, lists, times = rows["n"].to_numpy(), rows["terms"].combine_chunks(), rows["times"].combine_chunks()
        term, tf = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
        m = 100 - 25 + (25 * n * n_docs) // n_terms
        return Index(rows["doc_id"].to_numpy(), term, place, weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[place])))

    held, docs, size = [], 0, 0
    for whole in batches:
        for at in range(0, len(whole), 1024):
            batch = whole.slice(at, 1024)
            postings = len(batch.column(2).flatten())
            if held and (docs + len(batch) > INDEX_DOCS or size + postings > INDEX_POSTINGS):
                yield built(held)
                held, docs, size = [], 0, 0
            held.append(batch)
            docs, size = docs + len(batch), size + postings
    if held:
        yield built(held)


def _search_block(docs: DataFrame, queries: list[tuple[int, list[str]]], k: int, id_col: str, text_col: str) -> DataFrame | None:
    """(query, doc_id, score) of the best documents for the queries of one block."""
    numbers = {t: i for i, t in enumerate(sorted({t for _, held in queries for t in held}))}
    stored = written(postings(docs, numbers, id_col, text_col), "postings")
    n_docs, n_terms = stored.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs or not numbers:
        return None
    holding = np.zeros(len(numbers), np.int64)
    for term, count in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the block
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holding.tolist()], np.int64)
    asked = []
    for query, held in queries:
        counts = Counter(map(numbers.__getitem__, held))
        if counts:
            asked.append((query, np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(asked)
        for index in _indexes(batches, weights, n_docs, n_terms):
            best = [index.search(wanted, times, k, found) for (_, wanted, times), found in zip(asked, best, strict=True)]
        for (query, _, _), (scores, ids) in zip(asked, best, strict=True):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), query), "doc_id": ids, "score": scores})

    return stored.filter("doc_id IS NOT NULL").mapInArrow(search, "query long, doc_id long, score long")


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, *, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query; equal scores go by ascending id.

    Returns query_id, rank (from 1), doc_id and score. With N documents that hold a term, L terms in all of
    them and df documents holding a term, the term weighs floor(1000 ln((2N + 2) / (2 df + 1))). A document
    of n terms, tf of them the term, scores weight * (10^9 tf div (1000 tf + 12 m)) for it, where
    m = 75 + (25 n N) div L; terms that the query repeats count as often.

    NULL and empty texts hold no term. Documents without an id count in N, L and df but are not
    returned; rows that repeat an id are documents of their own. Repeated queries (same id and text)
    count once, and queries that share only their id are ranked together as one longer query. No documents or no
    queries give an empty result.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.coalesce(F.col(query_text).cast("string"), F.lit("")).alias("text")).distinct()
    asked = asked.groupBy("id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    asked = written(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    results = []
    for block in range(blocks):
        held = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()  # bounded by BLOCK_CHARS
        found = _search_block(docs, [(q, terms(t)) for q, t in held], k, id_col, text_col) if held else None
        results += [] if found is None else [found]
    if not results:
        return asked.select(F.col("id").alias(query_id), F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "id"), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")
