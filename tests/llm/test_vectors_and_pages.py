"""Vector and page operators against plain re-computations, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import embedding_dedup, main_text, nearest, url_trust
from tripscope.llm.links import group_roots

VECTORS = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters, exact copies, and vectors that have no direction."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3500, 16))
    x[3000:3400] = x[rng.integers(0, 40, 400)] + 0.05 * rng.standard_normal((400, 16))
    x[3400:] = x[7]
    good = [(i, v, 0) for i, v in enumerate(x.astype(np.float32).tolist())]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    return good, [(9000 + i, v, None) for i, v in enumerate(bad)]


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 700])
def test_linked_vectors_equal_all_pairs(spark, vectors, monkeypatch, block):
    """With leaves compared as a whole and in blocks."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    good, bad = vectors
    x = np.array([v for _, v, _ in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    root = group_roots(len(x), *np.nonzero(near))
    want = {i: (int(near[i].sum()), int(root[i]), i == root[i]) for i in range(len(x))}
    want |= {i: (0, i, True) for i, _, _ in bad}
    got = embedding_dedup.linked_vectors(spark.createDataFrame([*good, *bad], VECTORS)).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    for rows in ([], bad[:2]):
        assert embedding_dedup.linked_vectors(spark.createDataFrame(rows, VECTORS)).count() == len(rows)


@pytest.mark.parametrize(("part", "block"), [(nearest.PART, nearest.BLOCK), (200, 10)])
def test_nearest_vectors_are_found(spark, vectors, monkeypatch, part, block):
    """With files searched as a whole and in parts, by blocks of queries."""
    monkeypatch.setattr(nearest, "PART", part)
    monkeypatch.setattr(nearest, "BLOCK", block)
    good, bad = vectors
    x = np.array([v for _, v, _ in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([*good, *bad], VECTORS)
    found = {}
    for r in sorted(nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]), abs=1e-12)
    hits = 0
    for q in range(0, len(x), 50):
        score = (x * x[q]).sum(axis=1)
        score[q] = -2
        hits += len({*np.lexsort((np.arange(len(x)), -score))[:5].tolist()} & {*found[q]})
    assert hits >= 0.9 * 5 * len(found) and len(found) == 70
    assert found[3400] == [7, 3401, 3402, 3403, 3404]  # copies: smaller ids first
    assert nearest.nearest_vectors(table.where("vec_id > 8999"), F.lit(True)).isEmpty()


PAGE = """<html><head><title>No</title></head><body class="has-sidebar"><div class=menu><a href=/>Home</a> x</div>
<div id="cookie-notice">We use cookies on this site, which is a long notice.</div><div>About us</div><h1>A title</h1>
<p>First paragraph with enough text in it to be one, &amp; it goes on for a while, as such paragraphs do.</p><p>Short.</p>
<div class="ad">Buy now</div><p>Third&nbsp;paragraph   again, with a <b>bold</b> word and
a line break.</p><script>var a = "<p>no</p>"</script>
<div class="comments"><div>What a nice article, thank you for writing it.</div></div><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_page_furniture_out():
    """Made-up pages."""
    lines = main_text.main_text(PAGE).split("\n")
    assert lines[0] == "A title" and lines[2:] == ["Short.", "Third paragraph again, with a bold word and a line break."]
    assert lines[1].startswith("First paragraph with") and "& it goes" in lines[1]
    article = "<nav>Menu</nav><article><h1>T</h1><p>a<p>b<br>c<aside>no</aside></article><p>Outside, a longer text than the article has."
    assert main_text.main_text(article) == "T\na\nb c"
    assert [main_text.main_text(p) for p in (None, "", "<p", "<p>cut off <b")] == ["", "", "", "cut off"]


def test_main_text_outside_of_teaser_articles_is_found():
    """A made-up page: its text lies between cards that announce other pages."""
    card = '<article><h3><a href="/x">Another story</a></h3><p>Read what happened next.</p></article>'
    text = [f"Paragraph {i} of the story, which has enough words to be told from a menu or a card." for i in range(6)]
    body = [f"<p>{t}</p>" for t in text]
    page = f"<body>{card}<div><h1>The story</h1>{''.join(body[:3])}</div>{card}<div>{''.join(body[3:])}</div>{card}{card}</body>"
    assert main_text.main_text(page).split("\n") == ["The story", *text]


@pytest.mark.parametrize(("element", "listed"), [("article", 8), ("main", 0), ("main", 2)])
def test_main_text_keeps_blocks_of_links(element, listed):
    """Made-up pages with links in their text, some of them written in character references."""
    coded = "".join(f"&#{ord(c):05};" for c in "ten letter")
    long = "A paragraph that has a link in it and goes on for long enough to be worth much more than the link is:"
    sources = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(listed))
    page = f"<{element}><h1>T</h1><p>{long} <a href=/a>{coded}</a></p><ul>{sources}</ul><p>{long}</p><p><a href=/b>Full report</a></p></{element}>"
    want = ["T", f"{long} ten letter", *(f"Source {i}" for i in range(listed)), long, "Full report"]
    assert main_text.main_text(page).split("\n") == want


SENTENCE = "A sentence that is long enough to be taken for running text by anyone."


@pytest.mark.parametrize(("page", "want"), [
    (f'<article><h1>T</h1><p>{SENTENCE}<h2 id="related-work">Related work</h2><p>a.<h2 id="search">Search</h2><p>b.</article>',
     ["T", SENTENCE, "Related work", "a.", "Search", "b."]),
    (f'<article><p>{SENTENCE}<section id="social-effects"><h2>Effects</h2><p>Many.</section><p class="share-price">Up.</article>',
     [SENTENCE, "Effects", "Many.", "Up."]),
    (f'<article><p>{SENTENCE}<div class="share-buttons">Share</div><section id="comments"><p>First!</section></article>', [SENTENCE]),
    (f'<body><p>{SENTENCE}</p><p>{SENTENCE}</p><div class="ad"><p>Buy</p><p>this</p><p>now</p></div><p>The end.</p></body>',
     [SENTENCE, SENTENCE, "The end."]),
    (f"<article><p>{SENTENCE * 5}</article><article><p>Short one.</article>", [SENTENCE * 5, "Short one."]),
    (f'<nav><ul><li><a href="/">Home</a></li></ul><article><p>{SENTENCE}</article>', [SENTENCE]),
    (f'<nav><a href="/">Home</a><article><p>{SENTENCE}</article><footer><nav>x</nav></footer>', [SENTENCE]),
    (f"<article><p>{SENTENCE}</article><div>&copy; 2016 Some Company. All rights reserved. Do not copy this text anywhere.</div>", [SENTENCE]),
])
def test_main_text_is_told_from_furniture_on_odd_pages(page, want):
    """Made-up pages: names that only look like furniture, adverts in the text, short articles, unclosed menus, unmarked notices."""
    assert main_text.main_text(page).split("\n") == want


def test_pages_without_rows(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.with_main_text(none).count() == 0 and url_trust.judge_urls(none).count() == 0


def test_urls_are_judged_by_the_longest_rule_and_by_links(spark):
    """Made-up hosts: ``friend.org`` links to a blocked host."""
    link = '<a class="x" href="https://BAD.net/x">b</a>'
    pages = [
        (1, "http://A.Example.NET/en/x?q", None), (2, "https://example.net/de/", ""), (3, "x://example.com/de/a#b", ""),
        (4, "http://notexample.com/de/", ""), (5, "http://friend.org/es/", link), (6, "http://u.org/fr/", ""), (7, None, None), (8, "no url", link),
        (9, "http://bad.net", ""), (10, "http://bad.net/", ""), (11, "http://bad.net/a", None),
    ]
    got = {r["page_id"]: tuple(r)[1:5] for r in url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("example.com", "/de/a", "example.com/de/", "block"), 4: ("notexample.com", "/de/", None, "allow"),
        5: ("friend.org", "/es/", None, "block"), 6: ("u.org", "/fr/", "org/fr/", "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad.net", "", None, "block"),
        10: ("bad.net", "/", "net/", "block"), 11: ("bad.net", "/a", "net/", "block"),
    }


def test_hosts_that_link_to_a_blocked_one_are_blocked_however_many_they_are(spark):
    """Made-up hosts: thirty link to a blocked host alone, one links to it among many others, one links to a linking host."""
    link = '<a href="http://{}/">x</a>'.format
    pages = [(i, f"http://fan{i}.xyz/", link("bad.net")) for i in range(30)]
    pages += [(30, "http://bad.net/", ""), (31, "http://list.xyz/", link("bad.net") + "".join(link(f"other{i}.xyz") for i in range(30)))]
    pages += [(32, "http://second.xyz/", link("fan1.xyz")), (33, "http://other1.xyz/", "")]
    judged = url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"] for r in judged if r["verdict"] == "allow"} == {31, 33}
