"""License scans by diagonal voting.

Phrases and notices are templates of known words. The hashes of all runs of a few words in a text
are joined to the places of the same runs in the templates. A copy of a template shows as many hits
on one diagonal (place in the text minus place in the template). Words put in or left out move the
rest to a neighbouring diagonal, so close diagonals of one notice are merged before the span is
checked for how much of the notice it holds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.common import run_hashes, text_or_empty, words

#: Phrases that must stand word for word, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Usual wordings of license notices, with SPDX-like labels.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2 0", "you may not use this file except in compliance with the license"],
    "gpl-3.0": ["licensed under the gnu general public license version 3"],
    "gpl-2.0": ["licensed under the gnu general public license version 2"],
    "mit-notice": [
        "released under the mit license", "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
        "and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-3-clause": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "zlib": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely "
        "subject to the following restrictions",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc-by-nc-4.0": ["licensed under cc by nc 4 0"],
    "cc-by-4.0": ["licensed under cc by 4 0"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}
#: Short wordings that name a license and its version; a word may be put in between their ends.
WORDINGS = {
    "apache-2.0": ["apache license version 2 0"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3"],
    "gpl-2.0": ["gnu general public license version 2", "gnu general public license v2"],
    "mpl-2.0": ["mozilla public license version 2 0"],
}
#: Names too short to spare a word: with another word in them they would name another license.
NAMES = {
    "apache-2.0": ["apache license 2 0", "apache license v2 0", "apache license v 2 0", "apache 2 0 license"],
    "gpl-3.0": [
        "gnu general public license 3", "gpl version 3", "gpl v3", "gpl 3 0",
        "gnu general public license as published by the free software foundation either version 3",
    ],
    "gpl-2.0": [
        "gnu general public license 2", "gpl version 2", "gpl v2", "gpl 2 0",
        "gnu general public license as published by the free software foundation either version 2",
    ],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "lgpl v3", "lgpl v2 1", "lgpl 3 0", "lgpl 2 1"],
    "agpl": ["gnu affero general public license", "agpl v3", "agpl 3 0"],
    "epl-2.0": ["eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license version 2 0", "epl 2 0"],
    "cc-by-nc-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international"],
    "cc-by-sa-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international"],
    "cc-by-nc-sa-4.0": ["cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0 international"],
    "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0 international"],
    "mpl-2.0": ["mozilla public license 2 0", "mozilla public license v 2 0", "mpl 2 0"],
}
PHRASE_RUN, NOTICE_RUN = 2, 4
#: Words by which two diagonals of one copy may differ, and the share of a notice's runs to find. Its
#: last run, which often names the version, must be among them.
DRIFT, LEAST_SHARE = 3, 0.6
#: The share for short wordings, whose first run must be found too.
WORDING_SHARE = 0.75


def template_runs(spark, phrases: dict[str, str], notices: dict[str, list[str]], wordings: dict[str, list[str]], names: dict[str, list[str]]) -> DataFrame:
    """Every run of every template: run, template, place, runs in the template, label, base, and the
    share of runs that a copy must hold (``least``)."""
    rows = [(p, label, True, 1.0) for p, label in phrases.items()]
    for templates, least in ((notices, LEAST_SHARE), (wordings, WORDING_SHARE), (names, 1.0)):
        rows += [(t, label, False, least) for label, ts in templates.items() for t in ts]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, text string, label string, base boolean, least double")
    found = words(F.col("text"))
    runs = F.when(F.col("least") == LEAST_SHARE, run_hashes(found, NOTICE_RUN)).otherwise(run_hashes(found, PHRASE_RUN))
    return table.select("template", "label", "base", "least", F.size(runs).alias("runs"), F.inline(runs)).withColumnRenamed("at", "place")


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES,
    wordings: dict[str, list[str]] = WORDINGS, names: dict[str, list[str]] = NAMES,
) -> DataFrame:
    """What licenses each text names: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels and score, one row per input row.

    ``base`` columns tell of phrases: all their places, the first and last one (in words from 0, else
    NULL) and their labels. ``labels`` adds those of notices, short wordings and names. ``score`` is the largest share of a
    notice that was found, and at least a half where a phrase stands. A NULL text counts as empty.
    The templates, not the data, set the size of the broadcast table.
    """
    if not all(re.fullmatch(r"\S+( \S+)+", p) for p in phrases):
        raise ValueError("a phrase needs two words at least")
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words(text).alias("words"))
    runs = F.concat(run_hashes(F.col("words"), PHRASE_RUN), run_hashes(F.col("words"), NOTICE_RUN))
    key = ["doc_id", "text_hash"]
    hits = (
        rows.select(*key, F.inline(runs))
        .join(F.broadcast(template_runs(docs.sparkSession, phrases, notices, wordings, names)), "run")
        .select(*key, "template", "label", "base", "least", "runs", "place", (F.col("at") - F.col("place")).alias("start"))
        .distinct()  # repeated rows have the same hits
    )
    votes = hits.groupBy(*key, "template", "label", "base", "least", "runs", "start").agg(F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy(*key, "template").orderBy("start")
    apart = (F.col("least") == 1) | (F.col("start") - F.lag("start", 1, -(10**9)).over(order) > DRIFT)
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = merged.groupBy(*key, "template", "label", "base", "least", "runs", "span").agg(F.min("start").alias("start"), F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("runs"))
    ends = (F.col("last") == F.col("runs") - 1) & ((F.col("least") == LEAST_SHARE) | (F.col("first") == 0))
    good = spans.withColumn("share", share).filter((F.col("share") >= F.col("least")) & ends)
    base = lambda c: F.when(F.col("base"), F.col(c))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = good.groupBy(*key).agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).cast("long").alias("first_word"), F.max(base("start")).cast("long").alias("last_word"),
        joined(base("label")).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max(F.when(F.col("base"), 0.5).otherwise(F.col("share"))).alias("score"),
    )
    counted = rows.select(*key, F.size("words").cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["text_hash"] == found["text_hash"])
    none = lambda c, v: F.coalesce(found[c], F.lit(v)).alias(c)
    return counted.join(found, same, "left").select(
        counted["doc_id"], "n_words", none("n_base", 0), "first_word", "last_word", none("base_labels", ""), none("labels", ""), none("score", 0.0)
    )
