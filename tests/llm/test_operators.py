"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobilake.llm import decontamination, fingerprints, licenses, packing, personal_data, simhash, token_counts, token_store, toxicity, warc
from mobilake.llm.components import components

# All texts below are made up for the tests, the addresses, numbers and credentials in them too.
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdeimnorst", k=RANDOM.randint(2, 8))) for _ in range(400)]
PROSE = [" ".join(RANDOM.choices(WORDS, k=n)) + "." for n in (3, 40, 200, 900)]
NEAR = PROSE[3].replace(WORDS[0], WORDS[1])
ODD = ["", None, " ", "a", "İ ß  é\n\n日本 語 <|endoftext|> x", "9" * 5000, "a@" * 3000, ". . \x01!", "Same line.\n" * 50]
TEXTS = [*PROSE, PROSE[2], PROSE[2], NEAR, *ODD]
SCHEMA = "doc_id long, text string, fp string, words int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Ids out of order, one row repeated and columns named like inner ones."""
    rows = [((i * 7) % 97, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return sorted(((r.doc_id, r.text or "") for r in docs.collect()))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def ids(path: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]


def crc(tokens: list[int]) -> int:
    return zlib.crc32(array("I", tokens).tobytes())


def test_fingerprints_tell_how_alike_texts_are(spark, docs, empty):
    pieces = lambda t: set(re.findall(fingerprints.PARAGRAPH, t or ""))
    rows = [(i, a, b, c, "x") for i, a in enumerate(TEXTS) for b, c in ((TEXTS[i - 1], (a or "")[3:] + "New end."),)]
    pairs = spark.createDataFrame([*rows, rows[2]], "id int, text string, other string, edited string, sketch string")
    got = fingerprints.compare(pairs, "text", ["other", "edited"])
    assert got.columns == ["id", "sketch", "text", "other", "edited", "near_other", "near_edited"]
    found = got.collect()
    prints = {}
    assert sorted(r.id for r in found) == sorted([*range(len(TEXTS)), 2])
    for r in found:
        _, *texts, _ = rows[r.id]
        a, b, c = map(pieces, texts)
        assert r.near_other == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert r.near_edited == pytest.approx(len(a & c) / len(a | c))
        assert all(prints.setdefault(t or "", p) == p for t, p in zip(texts, (r.text, r.other, r.edited), strict=True))
    assert len(set(prints.values())) == len({frozenset(pieces(t)) for t in prints})
    assert fingerprints.compare(pairs.limit(0), "text", ["other"]).count() == 0


def test_differing_digests_are_recovered(spark, monkeypatch):
    """Every digest that only one version holds comes back, also from sketches that are too small at first."""
    parts = [[f"Line {i} of a text.\n" for i in r] for r in (range(0, 900), range(450, 1500), [], [7])]
    texts = spark.createDataFrame([(i, "".join(a), "".join(b)) for i, (a, b) in enumerate([parts[:2], parts[1:3], parts[2:], (parts[0], parts[0])])], "id long, a string, b string")
    pairs = texts.select("id", F.lit(1).alias("pair"), *[fingerprints.digests(F.col(c)).alias(c) for c in "ab"])
    want = {(r.id, d, side) for r in pairs.collect() for d, side in [*((d, 1) for d in set(r.a) - set(r.b)), *((d, -1) for d in set(r.b) - set(r.a))]}
    for room in (1.0, 0.1):
        monkeypatch.setattr(fingerprints, "ROOM", room)
        got = [(r.id, r.found, r.n) for r in fingerprints.differing(pairs).collect()]
        assert len(got) == len(want) and set(got) == want


def test_archives_round_trip(spark):
    long = "<p>" + "x" * 2000
    pages = spark.createDataFrame([(1, "http://a/\r\nb", long), (2, None, long), (3, "http://c/ü", None), (4, "d", "short"), (5, "e", "short"), (6, "f", long)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all((r.payload_bytes, r.payload_digest) == (len(t), hashlib.sha1(t.encode()).hexdigest()) for r, t in ((got[1], long), (got[3], ""), (got[5], "short")))
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_damaged_archive_is_refused():
    import io

    good = warc.record("urn:page:1", "u", "2026-01-01T00:00:00Z", b"payload", None)
    assert [r[6] for r in warc.records(io.BytesIO(good + good))] == [b"payload"] * 2
    other = zlib.compressobj(5, zlib.DEFLATED, 31)
    bad = other.compress(zlib.decompress(good, 31).replace(b"\r\n\r\npayload", b"\r\n\r\npaYload")) + other.flush()
    for data in (bad, good[:-12]):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(data)))


def test_near_duplicates_match_brute_force(docs, empty):
    got = simhash.near_duplicates(docs, 4, 4).collect()
    fps = [int(r.fingerprint, 16) for r in got]
    group = list(range(len(got)))
    for i in range(len(got)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    for i, r in enumerate(got):
        assert r.component_id == min(got[j].doc_id for j in range(len(got)) if group[j] == group[i])
    assert simhash.near_duplicates(empty, 4, 4).count() == 0
    kept = simhash.one_per_group(docs, 4, 4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got})


def test_links_join_dense_groups_without_all_pairs():
    rng = np.random.default_rng(1)
    fp = np.unique(np.bitwise_xor(np.uint64(12345), np.left_shift(np.uint64(1), rng.integers(0, 64, 300).astype(np.uint64))))
    fp = fp[np.argsort(np.bitwise_count(fp ^ simhash.PIVOTS[0]), kind="stable")]
    assert len(simhash.links_in_groups(np.zeros(len(fp), np.int64), fp, 2)) == len(fp) - 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, x) for x in range(101, 130)] + [(5, 5)]
    got = {r.a: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 21)} | {x: 100 for x in range(101, 130)}


def test_license_phrases_and_notices(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "MIT license; mit LICENSE", "the GNU General\nPublic License and CC-BY", "mit licenses", None,
             "Licensed under the GNU General Public License, version 3."]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (8, 1, 3, 3, "apache"), (4, 2, 0, 2, "mit"), (8, 2, 1, 6, "cc-by,gpl"), (2, 0, None, None, ""), (0, 0, None, None, ""), (9, 1, 3, 3, "gpl")]
    assert [r.labels for r in got] == ["apache,apache-2.0", "mit", "cc-by,gpl", "", "", "gpl,gpl-3.0"]


def test_short_license_wordings(spark):
    want = {
        "Apache License, Version 2.0": "apache,apache-2.0", "Apache License (ASL), Version 2.0": "apache,apache-2.0", "Licensed under the Apache License 2.0": "apache,apache-2.0",
        "GNU General Public License v3": "gpl,gpl-3.0", "GNU General Public Software License v3": "gpl-3.0", "GNU General Public License (GPL) version 2": "gpl,gpl-2.0",
        "Mozilla Public License, Version 2.0": "mpl-2.0", "the Mozilla Public License (MPL), version 2.0": "mpl-2.0", "CC BY 4.0": "cc-by,cc-by-4.0", "CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "GNU Lesser General Public License v3": "lgpl", "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0", "Eclipse Public License, Version 2.0": "epl-2.0", "Apache License and EPL 2.0": "apache,epl-2.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0", "GNU Affero General Public License": "agpl", "GNU Lesser Public License 4": "",
    }
    got = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in want], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == want


def test_changed_license_bodies_are_found(spark):
    """Whole grants with a word left out, put in or changed; repeated rows and an empty table too."""
    bodies = [(label, t) for label, ts in licenses.NOTICES.items() for t in ts if len(t.split()) > 20]
    changed = []
    for i, (label, text) in enumerate(bodies):
        w = text.split()
        changed += [(i, label, " ".join(w[:8] + w[9:])), (i, label, " ".join(w[:8] + ["really", *w[8:]])), (i, label, f"{WORDS[0]} " + " ".join(w[:8] + ["other", *w[9:]]) + f" {WORDS[1]}")]
    table = spark.createDataFrame([*changed, changed[0]], "doc_id int, votes string, text string")
    want = dict((i, label) for i, label, _ in changed)
    got = licenses.scan_licenses(table).collect()
    assert len(bodies) >= 5 and len(got) == len(changed) + 1
    assert all(want[r.doc_id] in r.labels.split(",") for r in got)
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_different_insults_count_wherever_they_stand():
    text = " ".join([toxicity.INSULTS[0]] * 60 + list(toxicity.INSULTS[:20]))
    assert toxicity.features(text, toxicity._Words(dict.fromkeys(toxicity.INSULTS, 6.0)))[5] == 20


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, k=60) + (rng.choices(["grobnik", "you idiot", "zorfal"], k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 601 and all(r.held_out == (toxicity.fold_of(r.doc_id) == 2) and 0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.95
    assert toxicity.score_documents(table.select("doc_id", "text").limit(0), table.select("doc_id", "toxic").limit(0)).count() == 0


def test_toxicity_scores_are_no_surer_than_unseen_labels(spark):
    """Where words say little about the label, scores stay near the share of toxic texts."""
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS, k=40)), int(rng.random() < 0.3)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    toxic = {i: t for i, _, t in rows}
    held = [r for r in got if r.held_out]
    loss = sum((r.score - toxic[r.doc_id]) ** 2 for r in held) / len(held)
    share = sum(toxic[r.doc_id] for r in held) / len(held)
    assert loss < share * (1 - share) * 1.1


def test_packing_holds_every_token_once(docs, rows, empty):
    path = tokenizer("byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, size=256).collect()
    want = [(d, k, len(t[k : k + 256]), crc(t[k : k + 256]), len(t)) for d, x in rows for t in [ids(path, x)] for k in range(0, len(t), 256)]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    packs = {}
    for r in got:
        packs.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in packs.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))] and sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip(docs, rows, empty):
    path, at, want = tokenizer("word_bpe_49k.json"), 0, []
    for doc_id, text in rows:
        tokens = ids(path, text)
        want.append((doc_id, at, len(tokens), crc(tokens)))
        at += len(tokens)
    assert sorted(map(tuple, token_store.stored_tokens(docs, path).collect())) == want
    assert token_store.stored_tokens(empty, path).count() == 0


def test_any_token_is_read_directly():
    values = np.random.default_rng(2).choice([0, 5, 255, 256, 70_000, 2**32 - 1], 3000).astype("<u4")
    file = token_store.TokenFile(token_store.pack([7, None], [1000, 3000], values))
    assert [file[i] for i in range(len(file))] == values.tolist() and file.doc_ids == [7, None]
    assert file.tokens(777, 2345).tolist() == values[777:2345].tolist()


def test_token_counts_match_the_model(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    want = [(d, len(t.encode()), n, n > 500) for d, t in rows for n in [len(model.encode(t))]]
    assert sorted(map(tuple, token_counts.count_tokens(docs, path, limit=500, frequent=50).collect())) == want


def test_odd_mixes_are_tokenized_as_the_libraries_do():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from mobilake.llm.tokens import id_encoder, length_encoder

    parts = ["a", "The", " ", "  ", "\n", "e\u0301", "Σ", "ß", "İ", "'s", "'", "!!", "?.", "<|endoftext|>", "<|", "_", "23", "日本", "\u2581", "\t", "\x1c", "\xa0", "\u3000", "$$$", "ǅ", "\u200b", "#" * 20]
    texts = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 25))) for _ in range(5000)]
    words, pieces = tokenizer("word_bpe_49k.json"), tokenizer("piece_bpe_32k.model")
    library, model = Tokenizer.from_file(words), SentencePieceProcessor(model_file=pieces)
    assert [b"".join(g) for g in id_encoder(words)(texts)] == [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert [sum(g) for g in length_encoder(pieces, {})(texts)] == [len(model.encode(t)) for t in texts]


def test_many_addresses_in_one_text(spark):
    """Made-up addresses; spans and redaction stay right over many blocks of matches."""
    text = "é " + " ".join(f"u{i}@ex{i % 7}.com x" for i in range(3000))
    found = personal_data.candidates(spark.createDataFrame([(text,)], "text string"))
    row = found.select(F.col("__base.start").alias("s"), F.col("__base.end").alias("e"), personal_data.redacted(F.col("text"), personal_data.all_spans([])).alias("clean")).first()
    assert list(zip(row.s, row.e, strict=True)) == [m.span() for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+\.com", text)]
    assert row.clean == "é " + " ".join(["[EMAIL] x"] * 3000)


def test_personal_data_spans_and_redaction(spark, docs):
    text = "é me.x@mail.example.com, 1.2.3.256 10.0.0.1; 4111 1111 1111 1111 or +49 (30) 123-4567. a@b.c_d@e.f"
    row = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    first, second = personal_data.personal_data(row).orderBy("doc_id").collect()
    want = [(k, text.index(v), v) for k, v in (("email", "me.x@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567"))]
    spans = ",".join(f"{k}:{s}:{s + len(v)}" for k, s, v in want)
    assert first.spans == spans and first.base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and second.spans == ""
    clean = personal_data.candidates(row).select(personal_data.redacted(F.col("text"), personal_data.all_spans([]))).first()[0]
    assert clean == "é [EMAIL], 1.2.3.256 [IP]; [CARD] or [PHONE]. [EMAIL][EMAIL]"
    assert personal_data.personal_data(docs).count() == docs.count()


def test_long_credentials_are_redacted_whole(spark):
    values = ["k9Z" * n for n in (4, 66, 67, 100, 7000)]  # made up, from 12 to 21,000 characters
    rows = [(i, f"login token={v} {WORDS[i]}") for i, v in enumerate(values * 10)]
    found = personal_data.candidates(spark.createDataFrame(rows, "doc_id int, text string"))
    clean = found.select("doc_id", personal_data.redacted(F.col("text"), personal_data.all_spans(personal_data.learn(found)))).collect()
    assert dict(map(tuple, clean)) == {i: f"login [SECRET] {WORDS[i]}" for i, _ in rows}


def test_benchmark_passages_are_found(spark, docs, empty):
    item = " ".join(WORDS[:40])
    bench = spark.createDataFrame([(1, item), (2, " ".join(WORDS[50:90])), (3, None), (4, "too short")], "item_id int, text string")
    held = spark.createDataFrame([(1000, PROSE[1] + " " + item.upper().replace(" ", ", ") + "! " + PROSE[2]), (1001, " ".join(WORDS[:20]))], "doc_id long, text string")
    got = decontamination.contaminated(docs.select("doc_id", "text").unionByName(held), bench).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in got] == [(1000, 1, 40, 1.0)]
    assert decontamination.contaminated(empty, bench).count() == 0


def test_short_benchmark_items_are_found_as_they_stand(spark):
    bench = spark.createDataFrame([(1, "Sum of Angles?"), (2, "quaternion"), (3, " . ")], "item_id int, text string")
    held = spark.createDataFrame([(1, "the sum, of angles: sum of angles"), (2, "sum of the angles"), (3, "Quaternion"), (3, "Quaternion")], "doc_id long, text string")
    got = decontamination.contaminated(held, bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in got] == [(1, 1, 1, 1.0), (3, 2, 0, 1.0)]
    assert decontamination.contaminated(held, bench.limit(0)).count() == 0


def test_frequent_words_over_many_partitions(spark):
    rows = [(" ".join(["often"] * 9 + ["seldom  once" + str(i)]),) for i in range(50)] + [(None,)]
    table = spark.createDataFrame(rows, "text string")
    for parts in (1, 90):
        assert token_counts.frequent_words(table.repartition(parts), "text", 2) == ["often", "seldom"]
    assert token_counts.frequent_words(table.limit(0), "text", 2) == []
