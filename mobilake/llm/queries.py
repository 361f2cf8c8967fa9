"""The corpus operators applied to a folder of tables; each takes (spark, folder).

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mobilake.llm import decontamination, html_blocks, licenses, packing, personal_data, ranked_search, simhash, token_counts, token_store, toxicity, warc


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    return warc.archived_pages(_read(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles differ in 4 bits or fewer."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), words=4, radius=4)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and notices in every document."""
    return licenses.scan_licenses(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a quarter of the ids held out of training."""
    return toxicity.score_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens to directly addressable files and list what they hold."""
    return token_store.stored_tokens(_read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those beyond a context of 4096."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.personal_data(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents hold."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for every benchmark item and return the 20 best of each."""
    return ranked_search.best_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=20)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_blocks.extract(_read(spark, folder, "pages"))
