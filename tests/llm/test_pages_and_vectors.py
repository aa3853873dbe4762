"""Operators on pages, vectors and tokens against brute force, on rows made up for the tests."""

from __future__ import annotations

import time
import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import bpe, extraction, neighbours, urls, vectors

RULES = (urls.Rule(urls.ALLOW, "com"), urls.Rule(urls.BLOCK, "example.com", "/en/"),
         urls.Rule(urls.ALLOW, "www.example.com", "/en/"), urls.Rule(urls.BLOCK, "a.org", "/x*y?z"))
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://Example.COM/en/a?b", "example.com", "/en/a", "example.com/en/", "block"),
    ("https://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/#x", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://b.a.org/x12yézw", "b.a.org", "/x12yézw", "a.org/x*y?z", "block"),
    ("http://a.org/x12yz", "a.org", "/x12yz", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    row = spark.createDataFrame([(url,)], "url string").select(urls.judged(F.col("url"), RULES).alias("j")).first().j
    assert tuple(row) == (host, path, rule, verdict)


def test_rules_longer_than_a_machine_word():
    rules = [urls.Rule(urls.BLOCK, f"h{i}.org", "/" + "ab" * i) for i in range(60)]
    lines = [f"org.h{i}.x./{'ab' * i}c".encode() for i in range(60)]
    assert (urls.Automaton(rules).matches(lines) == np.eye(60, dtype=bool)).all()


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>Title &amp; {n}</h1><p>First <b>bo</b>ld<br>line {n}<p>Caf&eacute;
  au   lait {n}</p><form><input value="x">Send</form><div class="comments"><p>First!</p></div>{close}
<aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_with_and_without_an_article_element(spark):
    """Made-up pages; those of the second host have no article element, but a slogan on each page."""
    rows = [(i, "a", PAGE.format(n=i, open="<article>", close="</article>")) for i in range(4)]
    rows += [(i, "b", PAGE.format(n=i, open="<div>Our slogan</div><div>", close="</div>")) for i in range(4, 8)]
    rows += [(8, None, None), (9, "a", ""), (10, None, "plain <i>te</i>xt"), (11, "c", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id int, host string, html string")
    found = extraction.with_main_text(pages, F.col("host"), F.col("html")).orderBy("page_id").collect()
    assert [r.main_text for r in found] == [
        *(f"Title & {i} First bold line {i} Café au lait {i}" for i in range(8)), "", "", "plain text", "deep"]


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="has-sidebar menu"><p>Text', "Text"),
    ('<article class="post comments-open share"><p>Text</article><p>Other', "Text"),
    ('<div class="widget"><form><article>Text</article></form></div>Other', "Text"),
    ('<main>Intro<div class="widget"><article>Text</article></div><nav><article>Other</article></nav></main>', "Intro Text"),
    ('<div class="related"><article>Other</article></div><article>Text</article>', "Text"),
    ('<div class="ad">Other</div><div class="no-ad">Text</div><div id="comments">Other</div>', "Text"),
])
def test_names_do_not_hide_the_article(page, text):
    assert extraction.main_text(extraction.parsed(page), set()) == text


def test_articles_and_menus_at_any_depth():
    deep = "<div>" * 2000
    for page in (f"Other{deep}<article><p>Text</p><nav>Menu</nav></article>", f"{deep}<p>Text</p><footer>End</footer>"):
        assert extraction.main_text(extraction.parsed(page), set()) == "Text"


def main_texts(spark, pages):
    table = spark.createDataFrame([(i, "a", p) for i, p in enumerate(pages)], "page_id int, host string, html string")
    return [r.main_text for r in extraction.with_main_text(table, F.col("host"), F.col("html")).orderBy("page_id").collect()]


def test_copies_and_repeats_on_few_pages_are_no_template(spark):
    """Made-up pages: four copies of one, one with equal headings, and others of the same host."""
    pages = ["<h3>Only here</h3><p>A text that has copies"] * 4 + ["<h2>Step</h2><p>One<h2>Step</h2><p>Two<h2>Step</h2><p>Three"]
    pages += [f"<p>Page {i} of this host" for i in range(3)]
    assert main_texts(spark, pages) == ["Only here A text that has copies"] * 4 + [
        "Step One Step Two Step Three", *(f"Page {i} of this host" for i in range(3))]


def test_notice_inside_articles_is_template(spark):
    """Made-up articles with one notice among their paragraphs, and ids of their own."""
    pages = [f'<article id="n{i}"><h2 id="h{i}">Title {i}</h2><p>First part of text {i}<p>Read <b>our</b> letter<p>End {i}</article>'
             for i in range(6)]
    assert main_texts(spark, pages) == [f"Title {i} First part of text {i} End {i}" for i in range(6)]


def test_template_does_not_grow_with_the_pages(spark):
    """Made-up pages, each with an element id and a class that no other has."""
    rows = [(1, f'<p>Same<h2 id="a{i}" class="b{i}">Title {i}</h2><p>Text {i}') for i in range(200)]
    found = extraction.templates(spark.createDataFrame(rows, "host long, html string"), F.col("host"), F.col("html")).collect()
    assert [len(r.template) for r in found] == [1]


def test_wrapper_has_optional_and_repeated_elements():
    pages = ["<ul><li>a<li>b</ul><p>x", "<ul><li>a</ul><h2>new</h2><p>y", "<dl><dt>1<dd>2<dt>3<dd>4</dl>"]
    wrapper, *others = (extraction.learned(extraction.parsed(p.replace("<li>b", "</li><li>b"))) for p in pages)
    for other in others:
        wrapper.n += other.n
        extraction.align(wrapper, other)
    kids = {k.key: k for k in wrapper.kids}
    assert (kids["ul"].n, kids["h2"].n, kids["p"].n, wrapper.n) == (2, 1, 2, 3)
    assert kids["ul"].kids[0].many and kids["p"].kids[0].text is None


def vector_table(spark, seed=1):
    """Made-up vectors: random ones, near and exact copies, and some without a direction."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((300, 24))
    x[100:160] = x[0] + 0.12 * rng.standard_normal((60, 24))
    x[160:170] = 3 * x[1]
    x[170:180] = x[2]
    rows = [(i, [float(v) for v in row], i % 2 if i < 100 else 0) for i, row in enumerate(x)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(310, rows[0][1], None), (0, rows[0][1], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def cosines(rows):
    x = np.array([r[1] if r[0] < 300 or r[0] == 310 else [np.nan] * 24 for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.nan_to_num(x @ x.T, nan=-2)


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    rows, table = vector_table(spark)
    found = vectors.near_duplicates(table).collect()
    assert len(found) == len(rows)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (cosines(rows) >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    for _ in rows:
        least = np.where(linked.any(1), np.minimum(least, np.where(linked, least, 999).min(1)), least)
    want = sorted(zip(ids.tolist(), linked.sum(1).tolist(), least.tolist()))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_nearest_vectors_reach_the_recall_and_are_exact(spark):
    rows, table = vector_table(spark)
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    scores, ids = cosines(rows), np.array([r[0] for r in rows])
    hits = total = 0
    for query in range(0, 300, 10):
        order = sorted({(-round(s, 12), int(i)) for s, i in zip(scores[query], ids) if i != query and s > -2})[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(scores[query][ids.tolist().index(r.vec_id)], abs=1e-12) for r in own)
        hits += len({i for _, i in order} & {r.vec_id for r in own})
        total += 5
    assert hits >= 0.9 * total


def test_few_vectors_are_all_found(spark):
    table = vector_table(spark)[1].where("vec_id in (1, 2, 3, 10)")
    found = neighbours.nearest(table, F.col("vec_id") == 10, 5).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3]
    assert neighbours.nearest(table.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_repeated_rows_of_a_neighbour_take_one_place(spark):
    """Made-up vectors at growing angles to the query's; the nearest ones have many rows."""
    rows = [(i, [float(np.cos(i / 20)), float(np.sin(i / 20))]) for i in range(12) for _ in range(7 if i in (1, 2) else 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for some in (table, table.where("vec_id < 7")):
        found = neighbours.nearest(some, F.col("vec_id") == 0, 5).orderBy("rank").collect()
        assert [(r.rank, r.vec_id) for r in found] == [(i, i) for i in range(1, 6)]
        assert [r.score for r in found] == pytest.approx([np.cos(i / 20) for i in range(1, 6)])


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def test_tokens_are_those_of_the_tokenizer_library(spark, ranks_path):
    """Random strings of characters that matter to the split, made up for the test."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    parts = ["'", " ", "  ", "\n", "\t", "s", "re", "ve", "ll", "d", "a", "Z", "é", "1", "٣", "!", "🙂", "　", "\0", "中"]
    texts = [None, "", " ", "ab" * 5000, "<|endoftext|>", *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000))]
    vocabulary = bpe.load(spark, ranks_path)
    rows = (spark.createDataFrame(list(enumerate(texts)), "id int, text string")
            .select("id", bpe.encoded(F.col("text"), vocabulary).alias("t"))
            .select("id", "t.*", bpe.decoded(F.col("t.ids"), vocabulary).alias("back")).orderBy("id").collect())
    for text, row in zip(texts, rows, strict=True):
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert row.back == (text or "").encode()
        first = np.frombuffer(row.pieces, dtype="<u4").tolist()
        words = [b"".join(library.decode_single_token_bytes(i) for i in ids[a:b])
                 for a, b in zip(first, [*first[1:], len(ids)])]
        assert b"".join(words) == row.back and all(words)


def test_page_of_unclosed_tags_is_read_quickly():
    for broken in ("<a ", "<a x='1' ", "<a", "<!x ", "<?x "):
        start = time.monotonic()
        extraction.parsed(broken * (1_000_000 // len(broken)))
        assert time.monotonic() - start < 10


def test_short_article_loses_the_long_menu_of_its_host(spark):
    """The menu has no telling names; pages are made up for the test."""
    menu = "".join(f"<div class='k'>Entry number {i} of the long list</div>" for i in range(30))
    rows = [(i, f"{menu}<div class='t'>Text {i}</div>", "h", [1]) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, html string, host string, template array<int>")
    found = extraction.with_main_text(pages, F.col("host"), F.col("html")).collect()
    assert {(r.page_id, r.main_text, r.host) for r in found} == {(i, f"Text {i}", "h") for i in range(8)}
