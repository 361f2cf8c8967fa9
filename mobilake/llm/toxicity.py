"""Toxicity scores from boosted trees over a few dense features of a text.

The features are densities: words of a lexicon, second-person words near them, capitals,
punctuation and disguised spellings. The lexicon starts from common insults and grows by words and
word beginnings that mark toxic texts in labelled examples. An isotonic fit turns the trees' output
into a probability.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty, written

#: Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers pathetic scum worthless trash clown disgusting imbecile fool jerk filth "
    "dummkopf trottel abschaum widerlich vollidiot arschloch connard abruti imbécile ordure débile idiota estúpido imbécil basura asqueroso"
).split()
#: Second-person words in the same languages.
YOU = "you your yours yourself youre u ur du dich dir dein deine ihr euch tu te toi vous votre tú usted ustedes vosotros".split()
LEET = str.maketrans("013457@$!", "oieastasi")
LEXICON_TERMS = 4000
#: Labelled rows to learn from at most; more are sampled by a hash of the id.
LABELLED_ROWS = 20_000
NEAR = 5
PLAIN, DISGUISED, SECOND = 1, 2, 4


class _Words(dict):
    """What a word as it stands in a text is: a number of flags and a weight, worked out once."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon, self.you = lexicon, set(YOU)

    def __missing__(self, raw: str) -> float:
        word = raw.strip(".,;:!?\"'()[]…-*_").lower()
        weight, flags = self._weight(word), PLAIN
        if not weight and not word.isalpha() and len(word) < 40:
            weight, flags = self._weight(re.sub(r"[\W\d_]", "", word.translate(LEET))), DISGUISED
        out = 10 * (flags if weight else SECOND if word in self.you else 0) + min(weight, 9.0)
        if len(self) > 1_000_000:
            self.clear()
        self[raw] = out
        return out

    def _weight(self, word: str) -> float:
        return max(self.lexicon.get(word, 0), self.lexicon.get(word[:5] + "*", 0), self.lexicon.get(word[:4] + "*", 0)) if word else 0


def features(text: str, table: _Words) -> list[float]:
    """Eleven densities of one text; all zero for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * 11
    n = len(words)
    codes = np.fromiter(map(table.__getitem__, words), np.float64, n)
    flags, weights = codes // 10, codes % 10
    hit = np.flatnonzero((flags == PLAIN) | (flags == DISGUISED))
    you = np.flatnonzero(flags == SECOND)
    near = np.searchsorted(you, hit + NEAR, "right") > np.searchsorted(you, hit - NEAR, "left") if len(hit) else hit
    chars = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = chars.sum()
    return [
        len(hit) / n, min(len(hit), 20), weights[hit].sum() / n, weights[hit].max(initial=0), np.minimum(weights[hit].sum(), 100), len({words[i] for i in hit}),
        np.sum(near) / n, chars[65:91].sum() / size, (chars[33] + chars[63]) / size, float(np.sum(flags == DISGUISED)) / n, np.log1p(n),
    ]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    steps: IsotonicRegressionModel | None = None

    def features(self, text: Column) -> Column:
        lexicon, made = self.lexicon, {}

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            table = made.setdefault("table", _Words(lexicon))
            return pd.Series([[float(x) for x in features(t, table)] for t in texts], dtype=object)

        return dense(text)

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """All rows and columns of ``docs`` with a score from 0 to 1. A NULL text counts as empty.

        A model that saw no labels of one of the two classes scores by the lexicon alone.
        """
        if not self.trees:
            hits = F.get(self.features(text_or_empty(text_col)), F.lit(1))
            return docs.withColumn(score_col, F.least(F.lit(1.0), hits / 3))
        inner = docs.withColumn("__features", array_to_vector(self.features(text_or_empty(text_col))))
        out = self.steps.transform(_raised(self.trees, inner))
        kept = [F.col(f"`{c}`") for c in docs.columns if c != score_col]
        return out.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("__calibrated"))).alias(score_col))


def _raised(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("__p", F.get(vector_to_array("__probability"), F.lit(1)))


def learn_lexicon(examples: DataFrame, terms: int = LEXICON_TERMS) -> dict[str, float]:
    """Words and beginnings of four or five letters (marked ``*``) that are far commoner in toxic
    examples, weighted by the logarithm of how much, along with the fixed insults."""
    word = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) > 2)
    begin = lambda n: F.transform(F.filter(word, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
    seen = examples.select("toxic", F.explode(F.array_distinct(F.concat(word, begin(4), begin(5)))).alias("term"))
    toxic, clean = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    lift = F.log((F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1)))
    found = seen.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter("t >= 3").withColumn("w", lift).filter("w >= 2 and t * w >= 15")
    best = found.orderBy(F.desc(F.col("w") * F.sqrt("t")), "term").limit(terms).collect()
    return {r["term"]: float(r["w"]) for r in best} | dict.fromkeys(INSULTS, 6.0)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on the texts that ``labels`` (id, toxic 0 or 1) covers, at most about ``most`` of them.

    The lexicon is learnt on one half and the trees on the other, so that the trees see words as
    fresh as in new texts. The calibration compares labels with what trees say that were grown
    without them: each half of the trees' examples is judged by trees of the other one. With too few
    examples for that it takes the final trees' own. Rows without a label or with a NULL one are left out.
    """
    known = labels.filter("toxic in (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    picked = known.filter(place < int(share * 1_000_000)).withColumn("half", F.pmod(F.hash("id"), F.lit(2)))
    examples = written(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(picked, "id").select("id", "text", "toxic", "half"), "examples")
    model = ToxicityModel(learn_lexicon(examples.filter("half = 0")))
    part = F.pmod(F.hash("id", F.lit("calibration")), F.lit(2)).alias("part")
    rows = examples.filter("half = 1").select(F.col("toxic").cast("double").alias("label"), part, model.features(F.col("text")).alias("f"))
    rows = written(rows, "toxicity-features").select("label", "part", array_to_vector("f").alias("__features"))
    groups = rows.select("label", "part").distinct().collect()
    if len({g["label"] for g in groups}) < 2:
        return model
    boosted = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__said", maxIter=15, maxDepth=3, stepSize=0.3, seed=5)
    boosted = boosted.setProbabilityCol("__probability").setRawPredictionCol("__raw")
    model.trees = boosted.fit(rows)
    if len(groups) == 4:
        judged = [_raised(boosted.fit(rows.filter(F.col("part") != k)), rows.filter(F.col("part") == k)) for k in (0, 1)]
        said = judged[0].select("__p", "label").unionByName(judged[1].select("__p", "label"))
    else:
        said = _raised(model.trees, rows).select("__p", "label")
    model.steps = IsotonicRegression(featuresCol="__p", labelCol="label", predictionCol="__calibrated").fit(said)
    return model


def fold(id_col: str) -> Column:
    """0 to 3, from the crc32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4


def fold_of(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 4


def score_documents(docs: DataFrame, labels: DataFrame, held_out: int = 2, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row, learning from the other folds' labels."""
    model = train(docs, labels.filter(fold("doc_id") != held_out))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", (fold("doc_id") == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
