"""Vector search, vector deduplication, page text and graph components.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from retail_engine.llm import embedding_dedup, graph, metric_search, page_text, queries

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Directions with close and equal partners, and vectors that take no part."""
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:10], 12, axis=0) + 0.12 * rng.standard_normal((120, 16))
    rows = [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate([*base, *near, *near[:20]])]
    odd = [None, [0.0] * 16, [NAN] + [1.0] * 15, [None] + [1.0] * 15, [INF] + [1.0] * 15, []]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_vector_links_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    table = spark.createDataFrame([*vectors, vectors[3]], "vec_id long, embedding array<float>, n int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, 0.9, recall=0.999999).collect()}
    ids = [i for i, _, odd in vectors if not odd]
    x = np.array([v for _, v, odd in vectors if not odd], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.arange(len(ids))
    for _ in ids:
        label = np.where(near, label[None, :], len(ids)).min(axis=1)
    assert len(found) == len(vectors)
    for i in ids:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(1000, 1006))
    assert embedding_dedup.near_duplicates(table.where("false")).count() == 0


def test_pairs_at_the_threshold_are_found_as_often_as_promised(spark):
    """Made-up pairs of cosine 0.9001, each of its own direction, at the usual settings."""
    rng = np.random.default_rng(11)
    one, other = rng.standard_normal((2, 6000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9001 * one + np.sqrt(1 - 0.9001**2) * other
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*one, *near])], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicates(table).where("vec_id >= 6000 and n_links = 1 and component_id = vec_id - 6000").count()
    assert found >= 0.996 * 6000


def test_more_vectors_need_few_more_copies():
    copies = {n: 2 * embedding_dedup.plan_tables(n, 0.9, 0.998)[1] for n in (51_000, 5_000_000, 5_000_000_000)}
    assert copies[51_000] <= 18 and copies[5_000_000] <= 54 and copies[5_000_000_000] <= 230


def test_top_inner_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(metric_search, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(metric_search, "PAGE", 8)
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-4, 5) for _ in range(3)]) for i in range(400)]  # many ties
    table = spark.createDataFrame([*rows, (401, None), (402, [1])], "vec_id long, vector array<long>")
    found = metric_search.top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    full = [*rows, (402, [1, 0, 0])]
    for q, v in rows[::50]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in full if i != q)[:5]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == q) == [(k + 1, *b) for k, b in enumerate(best)]
    few = metric_search.top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 0"), 5)
    assert few.count() == 2
    assert metric_search.top_inner_products(table.where("false"), table, 5).count() == 0


def test_long_vectors_have_exact_scores(spark):
    """Products here lie near each other far beyond what a float holds, and one beyond a long."""
    rng = random.Random(4)
    rows = [(i, [rng.choice([1, -1]) * (10**9 + rng.randrange(3)), rng.randrange(5)]) for i in range(300)]
    rows += [(300 + i, [rng.randrange(5), rng.randrange(5)]) for i in range(300)] + [(600, [2**62, 7])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_search.top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    for q, v in rows[::50]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:5]
        assert sorted((r["rank"], r.score, r.vec_id) for r in found if r.query_id == q) == [(k + 1, min(-s, 2**63 - 1), i) for k, (s, i) in enumerate(best)]


def test_nearest_vectors_of_the_table(spark, sf001):
    rows = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    found = queries.nearest_by_inner_product(spark, sf001).collect()
    for q in (i for i in rows if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(rows[q], w)), i) for i, w in rows.items() if i != q)[:5]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == q) == [(k + 1, *b) for k, b in enumerate(best)]


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5), (300, 301), (301, 300)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}


PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><div class='x1'><a href='/'>Home</a> Site {host}</div>"
    "<!-- <p>no</p> --><p>Story {i} &amp; more<br>text</p><p>Read   on</p>{more}<div id='comments'><p>Reader {i}</p></div></body></html>"
)


def test_templates_go_and_articles_stay(spark):
    rows = [(i, f"https://www.a.org/{i}", PAGE.replace("{i}", str(i)).replace("{host}", "A").replace("{more}", "<ul><li>x<li>y</ul>" * (i == 0))) for i in range(8)]
    rows += [(100 + i, f"https://b.org/{i}", "<body><div>Copied page</div><p>of one text</p></body>") for i in range(8)]
    article = "<nav>menu</nav><article><header><h1>Head {i}</h1></header><p>Always said</p><aside>see also</aside><p>open<p>end</article><footer>f</footer>"
    rows += [(200 + i, "c.org", article.replace("{i}", str(i))) for i in range(8)]
    rows += [(300, None, None), (301, "", ""), (302, "http://d", "1 < 2 <b>bold</b>&lt;i&gt; <script>x('</p>')"), (0, *rows[0][1:])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, version int")
    found = page_text.extract_text(table)
    assert found.count() == len(rows)
    text = {r.page_id: r.text for r in found.collect()}
    assert text[3] == "Story 3 & more text"  # its second paragraph stands on every page of the host
    assert text[0] == "Story 0 & more text\n\nx\n\ny"
    assert text[104] == "Copied page\n\nof one text"
    assert text[205] == "Head 5\n\nAlways said\n\nopen\n\nend"
    assert (text[300], text[301], text[302]) == ("", "", "1 < 2 bold<i>")
    assert page_text.extract_text(table.where("false")).count() == 0


def test_text_shared_by_few_pages_of_a_large_site_stays(spark):
    page = "<body><div>Home</div><h2>Title {i}</h2><p>Text {i}</p>{more}</body>"
    rows = [(i, f"https://large.org/{i}", page.replace("{i}", str(i)).replace("{more}", "<h2>References</h2>" * (i < 6))) for i in range(100)]
    text = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text == {i: f"Title {i}\n\nText {i}" + "\n\nReferences" * (i < 6) for i in range(100)}


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_ids_made_from_headings_drop_no_text(around):
    kept = "<section id='related-work'><h2 id='share-of-renters'>A</h2><p>B</p></section><div class='section' id='comments'><h3><span id='Social_ties'>C</span></h3></div>"
    gone = "<section id='replies' class='comments-area'><p>D</p></section><div id='related-posts'>E</div><ul id='share'><li>F</ul>"
    page = page_text.parse_page(f"<body><{around}>{kept}{gone}</{around}></body>")
    assert [b for b, named in zip(page.blocks, page.named) if not named] == ["A", "B", "C"]


def test_names_of_other_things_drop_no_text():
    kept = "<p class='ad-hoc'>A</p><div class='social-history'>B</div><div class='restaurant-menu'>C</div><h2 class='notice-period'>D</h2><p>E <span class='share-price'>5</span></p>"
    gone = "<div class='ad'>F</div><div class='x share-links'>G</div><p>H <span class='notice'><span>in</span> out</span><a class='ad'>I</a></p>"
    page = page_text.parse_page(f"<article>{kept}{gone}</article>")
    assert [b for b, named in zip(page.blocks, page.named) if not named] == ["A", "B", "C", "D", "E 5", "H"]


def test_deep_unclosed_elements_take_little_time():
    page = page_text.parse_page("<div>" * 40_000 + "text" + "</section>" * 40_000)
    assert page.blocks == ["text"]


def test_pages_of_the_table_give_their_articles(spark, sf001):
    found = queries.page_main_text(spark, sf001).collect()
    assert all(r.text and r.n_chars == len(r.text) and "©" not in r.text for r in found)
