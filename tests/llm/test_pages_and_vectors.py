"""Page texts, url rules and vector search on small made-up rows."""

from __future__ import annotations

import time
from collections import defaultdict

import numpy as np

from granary.llm import site_templates, url_rules, vector_search


def test_template_and_furniture_go(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>t</title></head><body><div class='top'><ul><li>Home</li><li>Page {i % 3}</li></ul></div>"
            f"<nav>menu</nav><div><h1>Story {i}</h1><p>First &amp; text\n {i}.<p>Second <b>part</b> {i}</div>"
            "<div id='c'><i>All rights reserved</i></div><footer>end</footer><script>var x='<p>no</p>'</script></body></html>"
        )

    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(20)] + [(90, None, None), (91, "x", ""), (92, "y", "<p>open <div")]
    found = site_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert len(texts) == 23
    for i in range(20):
        assert texts[i] == f"Story {i}\n\nFirst & text {i}.\n\nSecond part {i}"
    assert texts[90] == texts[91] == ""


def texts_of(spark, pages: list[str]) -> list[str]:
    """Main texts of pages of one host."""
    rows = [(i, f"http://site.example/{i}", page) for i, page in enumerate(pages)]
    found = site_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_article_in_a_wrapper_stays(spark):
    page = "<body><div id=page><ul><li>Home</li></ul><article><h1>Story {0}</h1><p>Text {0}.</p></article></div></body>"
    assert texts_of(spark, [page.format(i) for i in range(20)]) == [f"Story {i}\n\nText {i}." for i in range(20)]


def test_wrappers_named_like_furniture_stay(spark):
    text, side = "<h1>Story</h1><p>Text of the story.</p>", "<div class='sidebar'><p>Aside</p></div>"
    result = "<div class='search-result'><article><p>Found {}</p></article></div>"
    pages = [
        f"<body class='post has-sidebar'>{text}{side}</body>",
        f"<body><div class='content with-sidebar'>{text}{side}</div></body>",
        f"<body><div class='content with-sidebar'>{text}</div>{side}</body>",
        f"<body><div id='search-result'><article>{text}</article></div>{side}</body>",
        f"<body><form><div>{text}</div>{side}</form></body>",
        f"<body><article>{text}</article><aside><article><p>Aside</p></article></aside></body>",
        f"<body><div>{text}</div><div class='related'><article><p>Aside</p></article></div></body>",
        f"<body><form><div>{text}</div><aside><article><p>Aside</p></article></aside></form></body>",
        f"<body><div class='with-sidebar'><article>{text}</article></div><div class='notice'><p>{'Long notice. ' * 9}</p></div></body>",
        f"<body><h2>Hits</h2>{''.join(result.format(i) for i in range(3))}</body>",
    ]
    # A host each, so that nothing recurs.
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    found = site_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = [r.text for r in found.orderBy("page_id").collect()]
    assert texts == ["Story\n\nText of the story."] * 9 + ["Found 0\n\nFound 1\n\nFound 2"]


def test_recurring_boxes_leave_articles(spark):
    page = (
        "<body><main><h1>Story {0}</h1><div><h3>Letter</h3><p>Sign up for our weekly letter.</p></div><h2>Parts</h2>"
        "<ul><li>Salt</li><li>Part {0}</li></ul><div><p>Text {0}.</p></div><p>Advert of the day</p></main></body>"
    )
    copy = "<body><article><h1>Copy</h1><p>The same article.</p><p>On several pages.</p></article></body>"
    texts = texts_of(spark, [page.format(i) for i in range(20)] + [copy] * 10)
    assert texts[:20] == [f"Story {i}\n\nParts\n\nSalt\n\nPart {i}\n\nText {i}." for i in range(20)]
    assert texts[20:] == ["Copy\n\nThe same article.\n\nOn several pages."] * 10


def test_templates_of_large_hosts(spark):
    # A notice on 1,100 of 6,000 pages, and a host with more template hashes than one list may hold.
    notice = "<div><p>Notice of this section.</p></div>"
    pages = [f"<body><p>Text {i}.</p>{notice if i < 1100 else ''}</body>" for i in range(6000)]
    assert texts_of(spark, pages) == [f"Text {i}." for i in range(6000)]
    boxes = "".join(f"<div><p>Box {k}</p></div>" for k in range(4))
    rows = [(i, f"http://{i % 2}.example/", f"<p>Text {i}.</p>{boxes if i % 2 else notice}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = site_templates.extract_main_text(pages, longest_list=5)
    assert [r.text for r in found.orderBy("page_id").collect()] == [f"Text {i}." for i in range(40)]


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = {
        "http://a.com/en/x": ("a.com/en/", "block"), "https://WWW.a.com/en/": ("www.a.com/en/", "allow"),
        "http://b.a.com/en/?q=/fr/": ("a.com/en/", "block"), "http://xa.com/en/": ("com/", "allow"), "http://c.net/es/1": ("net/es/", "block"),
        "http://c.net/ES/1": (None, "allow"), "http://a.com": (None, "allow"), "a.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    assert got == dict(enumerate(urls.values()))


def test_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 16)).round(3)
    points[4000:4100] = points[17]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0] * 3), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([*enumerate(points.tolist()), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    met = 0
    for q in range(0, 6000, 100):
        scores = points @ points[q]
        scores[q] = -np.inf
        met += len({i for i, _ in found[q]} & set(np.lexsort((np.arange(6000), -scores))[:10].tolist()))
        assert all(np.isclose(s, scores[i]) for i, s in found[q]) and len(found[q]) == 10
    assert met >= 0.9 * 600
    assert set(found) == set(range(0, 6000, 100))


def test_malformed_pages_are_read(spark):
    # Made-up pages with broken markup around the same sentence.
    text = "A sentence that is long enough to count as running text on any page."
    pages = [
        f"<body><p>{text}</p><![foo[bar]]>", f"<body><p>{text}</p><!-- never closed <p>gone", f"<body><p>{text}</p><![if never closed",
        f"<body><![CDATA[x]]><p>{text}</p><?php echo", "<b>" * 20_000 + "</i>" * 20_000 + f"<p>{text}</p>",
    ]
    table = spark.createDataFrame([(i, f"http://h{i}.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    began = time.monotonic()
    assert {r.text for r in site_templates.extract_main_text(table).collect()} == {text}
    assert time.monotonic() - began < 60


def test_clustered_vectors_need_few_visits_and_repeated_rows_count_once(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 16))[rng.integers(0, 100, 6000)] + 0.2 * rng.normal(size=(6000, 16))
    books = (vector_search.fit_centroids(points[:, :8], 64), vector_search.fit_centroids(points[:, 8:], 64))
    assert vector_search.share_to_visit(points, books, 10, 0.95) < 0.15
    assert vector_search.share_to_visit(points[:1], books, 10, 0.95) == 1.0
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame([*rows, *rows[:50] * 30], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    right = 0
    for query, near in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        assert len(near) == len(set(near)) == 10
        right += len(set(near) & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 60 and right >= 0.9 * 600
