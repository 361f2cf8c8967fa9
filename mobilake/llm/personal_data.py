"""Personal data found by weak supervision.

Fixed patterns give the spans that always count. Looser patterns give further candidates. Labelers
vote on every candidate: its form, a gazetteer of known endings, prefixes and keywords, the words
before it, and what it stands next to. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, without any labelled text. A logistic classifier trained on
the resulting probabilities then decides which further candidates are personal data.

Texts are only touched by DataFrame functions, and once: candidates are stored with their votes,
which both the estimates and the results are made from. The driver sees the counts of vote patterns,
of which there are a few hundred at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.llm.common import let, text_or_empty, written

KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive repeats keep long runs from overflowing the matcher or taking quadratic time; they match
#: what greedy ones would.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further candidates: disguised addresses, numbers that may be phones, and assigned credentials.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9.+(-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9.-])",
    "secret": r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)[\x20]{0,2}[:=][\x20]{0,2}[\"']?[^\s\"',;]{6,}+[\"']?",
}
#: Strings of which every match of a pattern holds one; texts without them need no matching.
BASE_HOLDS = {"email": ("@",), "ip": (".",), "phone": ("+",)}
LOOSE_HOLDS = {"email": ("at)", "at]", "AT)", "AT]"), "secret": (":", "=")}
#: Mail domain endings, calling codes with area forms, card issuers' first digits, credential names.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|7|3[0-9]|4[0-9]|5[0-9]|6[0-6]|8[1-6]|9[0-8])|\(?0[0-9]|\(?[2-9][0-9]{2}\)?[ .-])",
    "secret": r"(?i)^(?:password|passwd|api|token|secret)",
}
#: Words that announce a kind.
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write to|courriel|correo|kontakt)", "ip": r"(?i)(?:\bip\b|address|host|server)",
    "card": r"(?i)(?:card|visa|credit|carte|karte|tarjeta)", "phone": r"(?i)(?:phone|tel|call|fax|mobile|anruf|appel|llam)",
    "secret": r"(?i)(?:login|user|account|auth|key)",
}
LABELERS = ("form", "gazetteer", "context", "edges")
CONTEXT = 30
SURE = 0.9


def block_size(n: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.sqrt(n))).cast("int")


def blocks_of(xs: Column) -> Column:
    """An array cut into as many blocks as each has elements, about.

    What is built element by element is copied with each step, so long arrays are worked on in blocks.
    """
    side = block_size(F.size(xs))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.size(xs) / side).cast("int") - 1)), lambda k: F.slice(xs, k * side + 1, side))


def find(text: Column, pattern: str, holds: Sequence[str] = ()) -> Column:
    """The leftmost matches that don't overlap: start and end in characters, the value, the
    characters before it and the one after it.

    What stands around a match comes from the pieces between matches, so that a long text with many
    matches is not walked through again for each. Where ``holds`` is given, every match must
    hold one of its strings.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = lambda found: F.struct(F.when(F.size(found) > 0, F.split(text, pattern, -1)).alias("parts"), found.alias("hits"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")
    last = lambda value: F.substring(value, -CONTEXT, CONTEXT)

    def placed(both: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            part, hit = F.get(both["parts"], i), F.get(both["hits"], i)
            start = state["at"] + F.length(part)
            end = start + F.length(hit)
            before = last(F.concat(last(F.coalesce(F.get(both["hits"], i - 1), F.lit(""))), last(part)))
            after = F.substring(F.concat(F.substring(F.get(both["parts"], i + 1), 1, 1), F.substring(F.coalesce(F.get(both["hits"], i + 1), F.lit("")), 1, 1)), 1, 1)
            span = F.struct(start.alias("start"), end.alias("end"), hit.alias("value"), before.alias("before"), after.alias("after"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def block(at: Column, k: Column) -> Column:
            places = F.sequence(k * side, F.least((k + 1) * side, n) - 1)
            return F.aggregate(places, F.struct(at.alias("at"), empty.alias("spans")), add, lambda s: s["spans"])

        n = F.size(both["hits"])
        side = block_size(n)
        long = lambda i: F.length(F.get(both["parts"], i)) + F.length(F.get(both["hits"], i))
        total = lambda xs: F.aggregate(xs, F.lit(0), lambda t, x: t + x)
        lengths = F.transform(let(F.transform(F.sequence(F.lit(0), n - 1), long), blocks_of), total)
        starts = let(lengths, lambda each: F.transform(each, lambda _, k: total(F.slice(each, F.lit(1), k))))
        return F.when(n > 0, F.flatten(F.transform(starts, block))).otherwise(empty)

    found = let(let(hits, parts), placed)
    return F.when(reduce(or_, [F.contains(text, F.lit(h)) for h in holds]), found).otherwise(empty) if holds else found


def well_formed(kind: str, value: Column) -> Column:
    """Whether a match of the kind's fixed pattern counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))).isin(0, 1, 2) | ((F.length(F.ltrim(p, F.lit("0"))) == 3) & (F.ltrim(p, F.lit("0")) <= "255"))
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def votes(kind: str, span: Column, fixed: bool) -> Column:
    """The labelers' votes on one match as a code: base 3 digits, 0 against, 1 no opinion, 2 for."""
    form = F.lit(2) if fixed else F.when(span["value"].rlike("[0-9]"), 2).otherwise(0) if kind == "secret" else F.lit(1)
    inside = span["after"].rlike(r"[\p{L}\p{N}]") | span["before"].rlike(r"[\p{L}\p{N}]$")
    each = [form, F.when(span["value"].rlike(GAZETTEER[kind]), 2).otherwise(0), F.when(span["before"].rlike(CUES[kind]), 2).otherwise(1), F.when(inside, 0).otherwise(2)]
    return F.concat(F.lit(f"{kind}:"), *[v.cast("string") for v in each])


def _named(kind: str, matches: Column, fixed: bool) -> Column:
    """Matches as spans: (rank, start, end, kind, code), which sort by kind, then start."""
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(matches, lambda s: F.struct(rank, s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), votes(kind, s, fixed).alias("code")))


def base_spans(text: Column) -> Column:
    """The spans of the fixed patterns, by kind, then start."""
    return F.concat(*[_named(kind, F.filter(find(text, BASE[kind], BASE_HOLDS.get(kind, ())), lambda s: well_formed(kind, s["value"])), True) for kind in KINDS if kind in BASE])


def loose_spans(text: Column, base: Column) -> Column:
    """Candidates beside the fixed spans, none overlapping one of them."""
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return F.concat(*[_named(kind, F.filter(find(text, LOOSE[kind], LOOSE_HOLDS.get(kind, ())), apart), False) for kind in LOOSE])


def reliabilities(patterns: dict[str, int], rounds: int = 60) -> dict[str, float]:
    """How likely each vote pattern (kind and votes) marks personal data.

    Expectation-maximisation for two classes: the share of real spans of each kind, and for each
    labeler how it votes on real and on other spans. Small counts are smoothed.
    """
    keys = sorted(patterns)
    kind = np.array([KINDS.index(k.split(":")[0]) for k in keys])
    vote = np.array([[int(v) for v in k.split(":")[1]] for k in keys]).reshape(len(keys), len(LABELERS))
    n = np.array([patterns[k] for k in keys], float)
    real = np.clip(0.5 + (vote - 1).sum(1) / (2 * len(LABELERS)), 0.05, 0.95)
    for _ in range(rounds):
        prior = np.array([(1 + (n * real)[kind == k].sum()) / (2 + n[kind == k].sum()) for k in range(len(KINDS))])
        like = []
        for weight in (n * real, n * (1 - real)):
            table = np.array([[1 + weight[vote[:, j] == v].sum() for v in range(3)] for j in range(len(LABELERS))])
            like.append(np.prod([(table / table.sum(1, keepdims=True))[j, vote[:, j]] for j in range(len(LABELERS))], axis=0))
        up, down = prior[kind] * like[0], (1 - prior[kind]) * like[1]
        real = up / (up + down)
    return dict(zip(keys, real.tolist(), strict=True))


def train_classifier(patterns: dict[str, int], real: dict[str, float], steps: int = 50) -> dict[str, float]:
    """A logistic span classifier over kinds and votes, trained on estimated probabilities; returns
    its probability for each vote pattern."""
    keys = sorted(patterns)
    rows = [[float(k.startswith(x)) for x in KINDS] + [float(v == str(o)) for v in k.split(":")[1] for o in range(3)] for k in keys]
    x, n, y = np.array(rows).reshape(len(keys), -1), np.array([patterns[k] for k in keys], float), np.array([real[k] for k in keys])
    n = n / max(n.sum(), 1) * 1000
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (n * (y - p)) - 0.1 * w)
    return dict(zip(keys, (1 / (1 + np.exp(-x @ w))).tolist(), strict=True))


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to every row the spans of the fixed patterns (``__base``) and further candidates (``__loose``)."""
    text = text_or_empty(text_col)
    return docs.withColumn("__base", base_spans(text)).withColumn("__loose", loose_spans(text, F.col("__base")))


def learn(found: DataFrame) -> list[str]:
    """The vote patterns that mark further personal data, estimated from the candidates of all texts."""
    counted = found.select(F.explode(F.concat("__base.code", "__loose.code")).alias("code")).groupBy("code").count()
    patterns = {r["code"]: r["count"] for r in counted.collect()}
    if not patterns:
        return []
    return sorted(k for k, p in train_classifier(patterns, reliabilities(patterns)).items() if p >= SURE)


def all_spans(accepted: Sequence[str]) -> Column:
    """The fixed spans and the candidates with an accepted vote pattern, by kind, then start."""
    return F.array_sort(F.concat("__base", F.filter("__loose", lambda s: s["code"].isin(*accepted))))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of the fixed kinds, a digest of their spans and all spans, one row per input row.

    Spans are ``kind:start:end`` in characters, the end exclusive. A NULL text counts as empty and
    has none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = written(candidates(rows).drop("text"), "personal-data")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("__base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(shown(F.col("__base")).cast("binary"), 256)
    return found.select("doc_id", *[count(k) for k in BASE], digest.alias("base_sha256"), shown(all_spans(learn(found))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping ones are taken as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def put_block(whole: Column, block: Column) -> Column:
        end = F.greatest(whole["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def inside(piece: Column) -> Column:
            def put(made: Column, s: Column) -> Column:
                fresh = F.concat(made["out"], F.substring(piece, made["at"] - whole["at"] + 1, s["start"] - made["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
                return state(F.greatest(made["at"], s["end"]), F.when(s["start"] >= made["at"], fresh).otherwise(made["out"]))

            return F.aggregate(block, state(whole["at"], F.lit("")), put, lambda made: state(made["at"], F.concat(whole["out"], made["out"])))

        return let(F.substring(text, whole["at"] + 1, end - whole["at"]), inside)

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(let(ordered, blocks_of), state(F.lit(0), F.lit("")), put_block, rest)).otherwise(text)
