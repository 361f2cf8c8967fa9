"""Main-text extraction on hand-made and invented pages."""

from __future__ import annotations

import numpy as np
import pytest

from mobilake.llm import block_labeller
from mobilake.llm.html_blocks import extract
from mobilake.llm.html_leaves import Reader

# All pages below are made up for the tests.
STORY = "The old bridge over the river was closed on Monday. Engineers had found cracks in two of its arches, and repairs will take until spring."
PLAIN = f"""<!DOCTYPE html><html><head><title>Bridge closed</title><script>if (1<2) document.write("<p>no</p>")</script></head><body>
<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><article><h1>Bridge &amp; river</h1><p>{STORY}<p>Short <b>b</b>it.</article>
<footer>&copy; Town news</footer></body></html>"""
NAMED = f"""<body><div id="top-menu" class="menu"><a href=/>Home</a> <a href=/x>Sport</a></div>
<div class="cookie-banner"><p>We use cookies to improve this page.</p><button>Accept</button></div>
<div class="wrapper"><div class="post-content"><h2>Bridge closed</h2><p>{STORY}</p><div class="ad">Buy two, pay one!</div><p>Buses&nbsp;go
  round by the   mill.</p></div><div class="sidebar"><h3>Most read</h3><ul><li><a href=/a>Ten best cakes</a></li></ul></div>
<section class="comments"><h3>2 comments</h3><p>I always said that this bridge would not last for long.</p><p>My cousin built it.</p></section>
<form class="newsletter"><label>Your address</label><input></form></div><div class="footer">All rights reserved</div>"""
WHOLE = [
    (PLAIN, f"Bridge & river {STORY} Short bit."),
    (NAMED, f"Bridge closed {STORY} Buses go round by the mill."),
    (None, ""), ("", ""), ("<p", ""), ("<!-- <article><p>x</p></article>", ""),
]


def test_main_texts(spark):
    rows = [(i, f"u{i}", page, "x") for i, (page, _) in enumerate([*WHOLE, WHOLE[0]])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").repartition(2)
    got = extract(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect())) == [(i, f"u{i}", text, len(text)) for i, (_, text) in enumerate([*WHOLE, WHOLE[0]])]
    assert extract(pages.limit(0)).count() == 0


def test_very_long_page(spark):
    paragraphs = [f"{STORY} {i}." for i in range(20_000)]
    page = PLAIN.replace("<p>Short", "".join(f"<p>{p}</p>" for p in paragraphs) + "<p>Short")
    got = extract(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert got.text == f"Bridge & river {STORY} {' '.join(paragraphs)} Short bit."


@pytest.mark.parametrize(("page", "blocks"), [
    ("a &lt b<p>x<div class='a>b'>y</p>z", ["a < b", "x", "y", "z"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>q<b>r</b> <br>s", ["1", "2", "3", "qr s"]),
    ("<a title=\"un>closed' href=x>t</a> 1<2 <3", ["closed' href=x>t 1<2 <3"]),
    ("<SCRIPT>a</b></SCRIPT >b<style>c", ["b"]),
    ("</div></p>&amp;lt; x<!-- > --><![CDATA[y]]>", ["&lt; x"]),
])
def test_blocks(page, blocks):
    assert [b.text for b in Reader().blocks(page)] == blocks


def test_paths_close_what_authors_left_open():
    tags = []
    for block in Reader().blocks("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><article><p>e<h2>f</h2><p>g</article>h"):
        path, at = [], block.path
        while at.parent:
            path.append(at.tag)
            at = at.parent
        tags.append(" ".join(path))
    assert tags == ["li ul", "li ul", "li ul li ul", "li ul", "p article", "h2 article", "p article", ""]


def test_gradients_match_differences():
    batch = block_labeller._dense(block_labeller.examples(3, 4))
    model = block_labeller.Labeller(1)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}

    def loss() -> float:
        paths, words, plain, wanted, lengths = batch
        there, turned = block_labeller._padded(lengths)
        odds, _ = model.forward(np.concatenate([paths @ model.w["path"], words @ model.w["word"], plain], 2), turned)
        return float((np.logaddexp(0, np.where(wanted > 0, -odds, odds)) * there).sum() / there.sum())

    for name, found in model.gradients(*batch).items():
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        model.w[name][at] += 1e-3
        more = loss()
        model.w[name][at] -= 2e-3
        less = loss()
        model.w[name][at] += 1e-3
        assert found[at] == pytest.approx((more - less) / 2e-3, rel=1e-2)


def test_unseen_layouts():
    pages = block_labeller.examples(99, 300)
    found = block_labeller.trained().scorer()([blocks for blocks, _ in pages])
    right = [(odds > 0) == (labels > 0) for odds, (_, labels) in zip(found, pages, strict=True)]
    assert np.concatenate(right).mean() > 0.99
    assert np.mean([r.all() for r in right]) > 0.95
