"""Web archives, main text and nearest vectors."""

import gzip

import numpy as np
import pytest

from orrery.llm import main_text, neighbours, warc


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, text string")


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "v", "<p>é</p>"), (5, "w", "\r\n\r\n\0"),
            (6, "long", "ab" * (9 << 20)), (4, "v", "<p>é</p>"), (None, "n", "<p>é</p>"),
            (-5, "minus", "m"), (-6, "minus", "m")]
    path = str(tmp_path / "warc")
    warc.write_warc(pages(spark, rows), path)
    back = warc.read_warc(spark, path).collect()
    found = {(r.page_id, r.url): r for r in back}
    assert len(back) == len(rows)
    assert [found[k].record_type for k in ((4, "v"), (1, "http://a/x%20y"), (3, "u"), (2, None), (None, "n"))] == [
        "response", "revisit", "response", "revisit", "revisit"]
    assert found[-6, "minus"].refers_to == -5 and found[-5, "minus"].record_type == "response"
    assert found[1, "http://a/x%20y"].refers_to == 4 and found[1, "http://a/x%20y"].payload_bytes == 9
    assert bytes(found[5, "w"].payload) == b"\r\n\r\n\0" and len(found[6, "long"].payload) == 18 << 20
    data = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(ValueError):
        list(warc.members(data[:-9]))
    record = next(warc.members(data))
    with pytest.raises(ValueError):
        warc.parse_record(record[:-5] + b"\r\n\r\n")


def test_main_text_of_marked_articles(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1>'
            '<p>one <b>t</b>wo<br>x<p>three\n  4<div class="ad">buy</div><section id="comments"><p>me!</p></section>'
            '<form>mail<input></form><script>"</p>"</script></article><footer>(c)</footer>')
    rows = [(1, "http://h/1", page), (2, None, None), (3, "", "plain <i>text"), (4, "x", "<p>a<p>b</p>c")]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {1: "A & b one two x three 4", 2: "", 3: "plain text", 4: "a b c"}


def test_site_templates_are_deleted(spark, words):
    rows = [(i, f"https://Host/{i}", f"<div><p>Our site</p><p>since 1999</p></div><div><p>{words(i, 9)}</p></div>")
            for i in range(12)] + [(99, "https://other/1", "<div><p>Our site</p></div>")]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {**{i: words(i, 9) for i in range(12)}, 99: "Our site"}


def test_site_texts_inside_marked_articles_are_deleted_and_copies_stay(spark, words):
    page = "<article><div><p>Read more</p><p>on our site</p></div><p>{}</p></article>"
    rows = [(i, f"https://host/{i}", page.format(words(i, 9))) for i in range(12)]
    rows += [(i, f"https://copies/{i}", page.format(words(99, 9))) for i in range(20, 35)]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {**{i: words(i, 9) for i in range(12)},
                   **{i: f"Read more on our site {words(99, 9)}" for i in range(20, 35)}}


def test_paragraphs_that_recur_by_chance_on_a_large_host_stay(spark, words):
    rows = [(i, f"https://host/{i}", f"<div><p>Our site</p></div><p>{words(i, 9)}</p>" + "<p>It rained.</p>" * (i < 12))
            for i in range(150)]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {i: words(i, 9) + " It rained." * (i < 12) for i in range(150)}


def test_names_alone_never_delete_an_article(spark):
    wrapped = {'class="page has-sidebar"': "All", 'class="no-comments"': "All", 'class="sidebar"': "All",
               'id="sidebarLayout"': "All", 'class="x comment-list"': "", 'class="adBox"': "", 'role="navigation"': ""}
    rows = [(i, f"http://h{i}/", f"<header>Site</header><div {a}><p>All</p></div>") for i, a in enumerate(wrapped)]
    rows += [(50, "http://a/", "<p>a<img src=x>b<form>c</form>d</p>"),
             (51, "http://b/", "<article><header><h1>Title</h1></header><div class=sidebar>no</div>text</article>")]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    assert got == {**dict(enumerate(wrapped.values())), 50: "ab d", 51: "Title text"}


def test_templates_without_telling_names_by_brute_force(spark, words):
    # Made-up sites of 1 to 40 articles, with blocks that stand on all, many or few of their pages.
    sites = {n: [[words(9000 + n, 6)] * (i % 9 != 1) + [words(i * 50 + n, 30)] + [words(7000 + n, 4)] * (i % 4 == 0)
                 for i in range(n)] for n in (1, 2, 3, 5, 12, 40)}
    rows = [(n * 100 + i, f"http://h{n}/{i}", "".join(f"<div><p>{b}</p></div>" for b in page))
            for n, site in sites.items() for i, page in enumerate(site)]
    got = {r.page_id: r.text for r in main_text.main_text(pages(spark, rows)).collect()}
    for n, site in sites.items():
        for i, page in enumerate(site):
            stay = [b for b in page if sum(b in other for other in site) <= max(1, 0.1 * n + 1.2 * n ** 0.5)]
            assert got[n * 100 + i] == " ".join(stay)
    assert got[500] != " ".join(sites[5][0]) and got[100] == " ".join(sites[1][0])
    assert main_text.main_text(pages(spark, rows).limit(0)).collect() == []


def test_nearest_vectors_by_brute_force(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(3000, 16)).astype("f4").astype(float)
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (None, [1.0] * 16), (9005, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_by_cosine(vectors, vectors.filter("vec_id % 50 = 0"), part_rows=300, block_rows=100).collect()
    found = {}
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    units = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        near = (units @ units[q]).round(12)
        near[q] = -9
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5].tolist()) & set(found[q]))
    assert hits >= 0.9 * 5 * 60 and found[100] == [101, 102, 103, 104, 105]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert neighbours.nearest_by_cosine(few, few.filter("vec_id = 0")).count() == 2
    assert neighbours.nearest_by_cosine(few.limit(0), few).count() == 0
