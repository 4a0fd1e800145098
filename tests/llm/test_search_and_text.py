"""Neighbour search, page extraction and toxicity."""

import random
import tracemalloc

import numpy as np
import pytest

from lendscope.llm.main_text import PageBlocks, main_text
from lendscope.llm.neighbours import nearest_neighbours
from lendscope.llm.toxicity import fit, score_toxicity, segments


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)).astype(np.float32)
    vectors[100:300] = vectors[100]  # one vector many times: ties go to the smaller id
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1050, [0.0] * 12, 1), (1100, [float("nan")] * 12, 1), (1150, [None] * 12, 1),
           (1200, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (1250, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int").repartition(4)
    found = nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=5).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    expected = {}
    for q in range(0, 700, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        expected[q] = np.lexsort((np.arange(700), -score))[:5].tolist()
    got = {q: [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] for q in expected}
    assert got == expected and len(found) == 5 * len(expected)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body>
<div class="site-header">Brand</div><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div class="post-{n} entry"><h1>Title &amp; {n}</h1><p>First   <b>bold</b>
line of the article {n}, which is long enough to matter.<p>Second &eacute;&#33; paragraph<br>goes on.
<div class="ad">Buy now</div><form><input><label>Mail</label></form><script>var t = "</p>";</script></div>
<aside>More stories to read</aside><div id="comments"><p>{comment}</p></div><footer>&copy; us</footer></body>"""


def test_main_text_uses_the_hosts_container(spark):
    pages = [(n, f"https://h.example/{n}", PAGE.format(n=n, comment="I disagree. " * (50 if n == 3 else 1)), "x")
             for n in range(6)]
    pages += [(90, None, None, "x"), (91, "not a url", "", "x"), (92, "https://o.example", "plain <i>text</i> &lt;", "x"),
              (None, "https://h.example/7", "<div>" * 3000 + "deep", "x")]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string, path string")).collect()}
    for n in range(6):
        assert found[n].text == (f"Title & {n}\nFirst bold line of the article {n}, which is long enough to matter.\n"
                                 "Second é! paragraph goes on.")
        assert found[n].n_chars == len(found[n].text)
    assert [found[i].text for i in (90, 91, 92, None)] == ["", "", "plain text <", "deep"]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_keeps_what_stands_around_the_body(spark):
    long = "A long paragraph of the article goes on and on. " * 20
    body = f"<article><h1>Title</h1><p>Intro</p><div class=body><p>{long}</div><div><a href=/>More stories</a></div></article>"
    chapters = "<main><h1>Title</h1><p>Intro</p>" + f"<section><p>{long}</section>" * 3 + "</main>"
    pages = [(n, f"https://{n % 2}.example/{n}", (body, chapters)[n % 2]) for n in range(6)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 6
    for row in found:
        assert row.text.split("\n") == ["Title", "Intro"] + [long.strip()] * (3 if row.page_id % 2 else 1)


def test_main_text_of_pages_unlike_their_host(spark):
    long = "A long paragraph of the article goes on and on. " * 20
    usual = f"<body><div class=story><p>{long}</p></div></body>"
    other = ("<body><div class=story><p>Short teaser</p></div>"
             f"<div class=report><p>{long}</p><p>{long}</p></div></body>")
    pages = [(n, f"https://h.example/{n}", usual) for n in range(5)] + [(5, "https://h.example/5", other)]
    pages += [(n, None, usual) for n in range(6, 9)] + [(9, None, other)]
    found = {r.page_id: r.text for r in
             main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[n] == long.strip() for n in (0, 1, 2, 3, 4, 6, 7, 8))
    assert found[5] == found[9] == "\n".join(["Short teaser", long.strip(), long.strip()])


def test_main_text_loses_no_part_of_the_article():
    long = "A long paragraph of the article goes on and on. " * 20
    for html, expected in (
            (f"<html><head><title>T</title><body><p>{long}</p></html>", [long]),  # head and body may stay open
            (f"<head><meta charset=x><p>{long}", [long]),
            (f"<article><h2 id=related-work>Related work</h2><p>{long}</p><section id=notice-period><p>Notice</p>"
             "</section></article>", ["Related work", long, "Notice"]),
            (f"<header><p>Site</p></header><article><header><h1>Headline</h1></header><p>{long}</p></article>",
             ["Headline", long]),
            (f"<div id=main><p>{long}</p></div><div id=comments-list><p>{long}</p></div><div class=site-footer>x</div>",
             [long])):
        assert PageBlocks(html).extract(None) == "\n".join(t.strip() for t in expected)


def test_main_text_of_deeply_nested_pages():
    depth = 50_000
    tracemalloc.start()
    page = PageBlocks("<div class=a>x" * depth + "<p>" + "text " * 30_000)
    assert page.extract(None).count("x") == depth + 30_000
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def brute_segments(score):
    """All maximal scoring segments by their definition, from the best one outwards."""
    if not len(score) or max(score) <= 0:
        return []
    total = np.concatenate([[0], np.cumsum(score)])
    best = max(((total[j] - total[i], -(j - i), -i, i, j) for i in range(len(score)) for j in range(i + 1, len(score) + 1)))
    i, j = best[3:]
    return [*brute_segments(score[:i]), (i, j), *[(a + j, b + j) for a, b in brute_segments(score[j:])]]


@pytest.mark.parametrize("seed", range(30))
def test_segments_are_the_maximal_ones(seed):
    rng = np.random.default_rng(seed)
    score = rng.normal(-0.3, 1, 25)
    found = segments(score)
    assert [(b, e) for b, e, _ in found] == brute_segments(score)
    assert np.allclose([s for *_, s in found], [score[b:e].sum() for b, e, _ in found])


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["zorgface", "plunkhead", "grimwart"]  # made up for this test

    def text(toxic):
        words = rng.choices(common, k=rng.randint(20, 200))
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(10), rng.choice(insults))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    model = fit(spark.createDataFrame(rows, "id long, text string, toxic int"))
    new = [(i, text(i % 4 == 0), "x") for i in range(200)] + [(900, None, "x"), (901, "", "x"), (None, "word", "x")]
    scored = score_toxicity(spark.createDataFrame(new, "doc_id long, text string, score string"), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0) for r in scored]
    assert len(scored) == len(new) and sum(right) >= 200 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.passages and r.passages[0].begin_word < 14 for r in scored if r.score >= 0.5)


def test_toxicity_without_labels_scores_nothing(spark):
    model = fit(spark.createDataFrame([], "id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert score_toxicity(docs, model).first().score < 0.01
    assert score_toxicity(docs.limit(0), model).count() == 0
