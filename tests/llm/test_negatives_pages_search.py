"""Hard negatives, page texts and lexical search against plain Python, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwise.llm import hard_negatives, lexical_search, main_text

VECTORS = "vec_id long, embedding array<float>, label int, anchor_id string"


def vector_rows(count: int, spread: float) -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, [rng.choice((-1, 0, 0.5, 1)) * spread for _ in range(6)], rng.randrange(3), "other") for i in range(count)]
    odd = [(None, rows[0][1], 1, None), (900, None, 1, None), (901, rows[1][1], None, None), (902, [1.0, None], 1, None)]
    odd += [(903, [float("nan")] * 6, 1, None), (904, [float("inf")] * 6, 1, None), (905, [], 1, None), (906, [spread], 2, None)]
    return rows + odd


def negatives_by_hand(rows: list[tuple]) -> list[tuple]:
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for a, own, vector in usable:
        if a % 10:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, label) for i, label, v in usable if i != a)
        for p, positive, label in [s for s in scores if s[2] == own][:5]:
            hard = [(-s, i) for s, i, other in scores if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(hard, 1)]
    return found


@pytest.mark.parametrize("spread", [1.0, 3e6])
def test_hard_negatives_match_plain_python(spark, spread):
    rows = vector_rows(120, spread)
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, VECTORS))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchor_rows=5, block_rows=30)
    expected = negatives_by_hand(rows)
    assert len(expected) > 30
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_with_repeated_ids_and_without_rows(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.75, 0.0], 2, "")]
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, VECTORS))
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") == 0)
    assert Counter(map(tuple, found.collect())) == {(0, 1, 1, 2, 65536, 49152): 2}
    assert hard_negatives.hard_negatives(vectors.where("false"), F.col("vec_id") == 0).count() == 0


def test_packed_scores_are_exact_for_any_size_of_number():
    rng = np.random.default_rng(2)
    for most in (1, 300, 50_000, 2**28):
        a, b = (rng.integers(-most, most, (n, 7)) for n in (5, 23))
        assert (hard_negatives.packed_scores(a.astype(float), b.astype(float)) == a @ b.T).all()


# A made-up page with everything that stands around an article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies, many, really.</div><header><a href=/>Site</a></header>
<div class=menu><a href=1>A</a> <a href=2>B</a></div><div id=main>
<div class="content"><h1>A title</h1><p>First one, with commas,&nbsp;and   length.<p>Second &amp; <b>bold</b><br>line
<script>var a = "</p>"</script></p><ul><li><a href=1>related</a><li><a href=2>pages</a></ul><ul><li>one point, made<li>two</ul>
<!-- <p>not this</p> --><form><input><label>Name</label></form></div>
<div class="sidebar"><p>Popular, they say.</p></div>
<section id="comments"><article class="comment"><p>I disagree, totally, with this, and that, and all of it.</p></article></section>
</div><footer>End</footer></body></html>"""


def test_main_text_leaves_out_what_stands_around_the_article():
    assert main_text.main_text(PAGE) == "A title First one, with commas, and length. Second & bold line one point, made two"


def test_siblings_of_the_best_container_stay():
    sections = "".join(f"<section><p>{'Some words, and more. ' * n}</p></section>" for n in (30, 9, 1))
    text = main_text.main_text(f"<body><h1>Top</h1>{sections}<div><p><a href=x>More, and more, and more of it</a></p></div></body>")
    assert text.startswith("Top Some words") and text.count("Some words") >= 39 and "More, and" not in text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("<p>a<p>b<div>c</div>", "a b c"),
        ("a < b <3", "a < b <3"),
        ("<p title='a>b'>c</p></div></p>d", "c d"),
        ("<script>never closed", ""),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<article><p>short.</p></article><div class=ad>An advert, with, many, commas, and words.</div>", "short."),
    ],
)
def test_main_text_of_unusual_pages(source, text):
    assert main_text.main_text(source) == text


def test_page_texts_keep_every_row(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None), (2, "v", "<p>é</p>" * 50_000, "x")]
    found = main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert Counter((r.page_id, r.url, r.n_chars) for r in found) == {(1, "u", 82): 2, (None, None, 0): 1, (2, "v", 99_999): 1}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranking_by_hand(docs: list[tuple], items: list[tuple], keep: int) -> list[tuple]:
    counted = [(d, terms(text)) for d, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scored = []
        for doc, count in counted:
            spread = 50 + 50 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * spread))
                for t in wanted & count.keys()
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        if item is not None:
            found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:keep], 1)]
    return found


def test_search_matches_plain_python(spark):
    rng = random.Random(8)
    words = ["Ärger", "the", "of", "x1", "É", "ß", *("".join(rng.choices("abcdEF", k=3)) for _ in range(60))]
    prose = lambda n: rng.choice((" ", ", ", "-")).join(rng.choices(words, k=n))
    docs = [(i, prose(rng.choice((1, 5, 40))), "x") for i in range(150)]
    docs += [(None, docs[3][1], "x"), (7, docs[7][1], None), (7, "another of one id", None), (200, None, ""), (201, "?!", ""), (202, prose(30_000), "")]
    items = [(i, prose(6), 1) for i in range(9)] + [(3, "more terms of the third", 1), (None, "the", 1), (50, None, 1), (51, "unknownterm", 1)]
    frames = spark.createDataFrame(docs, "doc_id long, text string, term string"), spark.createDataFrame(items, "item_id long, text string, rank int")
    found = lexical_search.search(spark, frames[0].repartition(3), frames[1], keep=20, block_docs=16, bundle_items=4)
    assert Counter(map(tuple, found.collect())) == Counter(ranking_by_hand(docs, items, 20))
    assert lexical_search.search(spark, frames[0].where("false"), frames[1]).count() == 0
    assert lexical_search.search(spark, frames[0], frames[1].where("false")).count() == 0
