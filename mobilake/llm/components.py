"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import written


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _fold(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))


def components(links: DataFrame) -> DataFrame:
    """(a, root): every linked node except roots, with the smallest node it can reach.

    ``links`` has two columns a and b of one type; their order and repeats don't matter. Large and
    small stars are formed in turn until nothing changes, which takes few rounds even for long
    chains. No node's neighbours are ever gathered in one place, only their minimum.
    """
    state = None
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    while True:
        now = written(_fold(_stars(now).distinct()).distinct(), "links")
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return now.withColumnRenamed("b", "root")
        state = seen
