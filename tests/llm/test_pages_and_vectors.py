"""Page texts, archives and exact search over made-up rows."""

import random
import time

from pyspark.sql import functions as F

from adtide.llm import topk, warc
from adtide.llm.extraction import extract_pages, main_text


def test_article_without_its_surroundings():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="ad">Buy, buy, buy</div><article><h1>T &amp; x</h1><p><b>One,  two<br>three<p>Four &lt;5</article>
    <div id="comments"><p>First, I think, this is good</div><form>Name</form><footer>&copy; x</footer><!-- end"""
    assert main_text(page) == "T & x\nOne, two three\nFour <5"
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    assert main_text("plain  text") == "plain text"


def test_titles_and_short_parts_stay_at_every_length():
    paragraph = "<p>" + "word, " * 4 + "x" * 376 + "</p>"
    for count in (2, 6, 8, 30):
        for outer in ("article", "main", "div"):
            page = f"<body><ul><li><a href=/>Home</a></ul><{outer}><h1>Title</h1><div>{paragraph * count}</div><p>Short end</p><div>Note</div></{outer}>"
            lines = main_text(page).split("\n")
            assert (lines[0], lines[-2:], len(lines)) == ("Title", ["Short end", "Note"], count + 3)


def test_names_remove_surroundings_only():
    article = """<article><h2 id="search-algorithms">One</h2><section id="related-work"><p>Two</p></section><p id="share-price">Three</p>
    <h2 id="search">Four</h2><div class="related-posts">x</div><div class="ad-slot-1">x</div></article>"""
    assert main_text(article) == "One\nTwo\nThree\nFour"
    text = "<p>" + "Some words, and more. " * 9 + "</p>"
    for name in ("content has-sidebar", "page banner", "search"):
        page = f'<div class="{name}">{text}<div class="sidebar">x</div></div><div class="site-footer">x</div>'
        assert main_text(page) == ("Some words, and more. " * 9).strip()
    assert main_text(f'<article><p>Short</p></article><div class="related">{text}</div><div id="comments">{text}</div>') == "Short"


def test_comments_and_teasers_written_as_articles_go():
    text = "<p>" + "Some words, and more. " * 9 + "</p>"
    kept = ("Some words, and more. " * 9).strip()
    others = f"""<section id="comments"><article>{text}</article><article class="comment">{text}</article></section>
    <div class="related-posts"><article>{text}</article></div><article class="comment">{text}</article>"""
    for page in (f"<main><article>{text}</article>{others}</main>", f"<article>{text}</article>{others}", f"<div class='page banner'><article><p>Own</p></article>{others}</div>"):
        assert main_text(page) == (kept if page.count(text) == 5 else "Own")


def test_parts_beside_the_article_stay_at_every_length():
    for size in (5, 60, 100, 3000):
        opening = "x" * size
        page = f"<body><nav>Menu</nav><p>{opening}</p><article><h1>T</h1><p>{'Long, long text. ' * 200}</p></article><div><p>End</p></div><div><a href=/>More</a></div>"
        assert main_text(page).split("\n")[::3] == [opening, "End"]


def test_broken_nesting_takes_time_in_proportion():
    n = 50_000
    start = time.process_time()
    for page in ("<div>" * n + "</section>" * n, "<p><div>" + "<span>x" * n + "</p>" * n, "<article>" * n + "x", "<p><div>" + "<h1>" * n):
        main_text(page)
    assert time.process_time() - start < 60


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>é😀</p>", "x")], "page_id long, html string, text string")
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_pages(pages).collect()} == {1: ("", 0), 2: ("é😀", 2)}


def test_archives_round_trip(spark, scratch):
    html = {1: None, 2: "", 3: "<p>a</p>\r\n\r\n\n", 4: "<p>a</p>\r\n\r\n\n", 5: "é" * 9000, 6: "<p>a</p>\r\n\r\n\n"}
    pages = spark.createDataFrame([(i, f"http://example.com/{i}\r\nx" if i > 1 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archive")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {1: 2, 2: None, 3: 6, 4: 6, 5: None, 6: None}
    for i, r in rows.items():
        payload = (html[i] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"], r["problem"]) == (len(payload), warc.payload_digest(payload), None)
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == payload


def test_damaged_records_are_reported():
    good = warc._record("response", 1, "u", b"abc", 3, warc.payload_digest(b"abc"), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["problem"] is None
    assert warc.parse_record(good.replace(b"abc", b"abd"))["problem"] == "the payload digest is wrong"
    assert warc.parse_record(good[:-1])["problem"] == "the content length is wrong"


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(6)]) for i in range(400)] + [(400, None), (401, [1, None]), (402, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<bigint>")
    found = {}
    for r in topk.top_k(vectors, F.col("id") % 20 == 0, 7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    usable = {i: v for i, v in rows if v is not None and None not in v}
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for q in range(0, 400, 20):
        best = sorted((-score(usable[q], v), i) for i, v in usable.items() if i != q)[:7]
        assert sorted(found[q]) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_repeated_ids_take_one_place_each(spark):
    rows = [(i, [i, 1]) for i in range(60)]
    vectors = spark.createDataFrame(rows + [row for row in rows[1:] for _ in range(20)], "id long, vector array<bigint>")
    best = topk.top_k(vectors, F.col("id") == 1, 7).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in best] == [(i, i + 1) for i in range(59, 52, -1)]
