"""Main text of web pages: every block of a page is labelled by a recurrent network.

Pages are cut into text blocks (``html_leaves``). The network (``block_labeller``) reads a page's blocks in
both directions and tells the article's own from menus, headers, footers, sidebars, notices,
adverts, forms and reader comments. It is trained when first needed, on invented pages, so it knows no
language and none of the pages it is used on; the tasks get its weights with the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.block_labeller import trained
from mobilake.llm.html_leaves import Reader

PAGES_AT_ONCE = 200
CHARS_AT_ONCE = 5_000_000


def main_texts(pages: list[str], reader: Reader, score) -> list[str]:
    """The article of each page: its blocks in order, joined by one space."""
    blocks = [reader.blocks(page) for page in pages]
    return [" ".join(b.text for b, odds in zip(page, found, strict=True) if odds > 0) for page, found in zip(blocks, score(blocks), strict=True)]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, under the first two columns' own names.

    Character references are decoded and white space within a block becomes one space. A NULL
    or empty page, or one without an article, gives an empty text. Every row is a page of its own, whatever its id;
    an empty table gives an empty result.
    """
    labeller = trained()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, score = Reader(), labeller.scorer()
        for whole in batches:
            for at in range(0, len(whole), PAGES_AT_ONCE):
                batch = whole.slice(at, PAGES_AT_ONCE)
                texts: list[str] = []
                some: list[str] = []
                for page in batch.column(2).to_pylist():
                    some.append(page or "")
                    if sum(map(len, some)) > CHARS_AT_ONCE:
                        texts += main_texts(some, reader, score)
                        some = []
                texts += main_texts(some, reader, score)
                reader.forget()
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(read, "id long, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
