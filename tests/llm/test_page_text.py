"""Page text from small pages made up for the test."""

import random
import time

import pytest

from canopy.llm.page_text import extract_text, page_lines, shared_lines


def longest(a, b):
    size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
    return size[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(1000):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 9))] for _ in range(2))
        found = sorted(shared_lines(a, b))
        rest = iter(b)
        assert all(a[i] in rest for i in found) and len(found) == longest(a, b)


FRAME = "<html><head><title>t</title></head><body><nav>Home</nav><script>var a='<p>no</p>'</script><div class='site-ad'>Buy</div>"


def test_pages(spark):
    pages = {
        1: ("http://a.example/x/1", FRAME + "<article><h1>One &amp; only</h1><p>A  <b>bold</b>\nword<p>Same line</article><footer>f</footer>"),
        2: ("http://a.example/x/2", FRAME + "<article><p>Two<!-- no --><p>Same line</p><form>f</form></article><div id=comments><p>Hi</div>"),
        3: ("https://b.example/1", "<div><p>Welcome</p></div><div><p>Text of three</p></div><p>All rights reserved"),
        4: ("https://www.b.example/2?q", "<div><p>Welcome</p></div><div><p>Text of four &am"),
        5: (None, None), 6: ("::", ""), 7: ("http://[bad", "plain <i>text</i>"),
    }
    rows = [(i, url, page, "x") for i, (url, page) in pages.items()]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)).collect()}
    assert found[1].text == "One & only\n\nA bold word\n\nSame line" and found[2].text == "Two\n\nSame line"
    assert found[5].text == found[6].text == "" and found[7].text == "plain text"
    assert "Text of three" in found[3].text and "Text of four &am" in found[4].text
    assert all(r.n_chars == len(r.text) and r.url == pages[i][0] for i, r in found.items())
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_comments_and_teasers_marked_as_articles_do_not_replace_the_body(spark):
    page = ("<div>Site name</div><div><p>Body of {0}</p></div><article class='comment'><p>Nice {0}</article>"
            "<aside><article><p>Teaser {0}</article></aside><p>All rights reserved")
    mixed = "<div>Site name</div><div><p>Lead of {0}</p></div><article><p>Rest of {0}<p>Same line</article><p>All rights reserved"
    rows = [(i, f"http://{host}.example/{i}", made.format(i)) for i, host, made in
            ((1, "a", page), (2, "a", page), (3, "b", mixed), (4, "b", mixed), (5, "c", page), (6, "d", mixed))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [found[i] for i in (1, 2)] == ["Body of 1", "Body of 2"]
    assert [found[i] for i in (3, 4)] == [f"Lead of {i}\n\nRest of {i}\n\nSame line" for i in (3, 4)]
    assert "Body of 5" in found[5] and found[6] == "Rest of 6\n\nSame line"


def test_only_names_of_frames_are_frames(spark):
    kept = ["<div data-grid='menu'><p>A</p></div>", "<div data-id=share>A</div>", "<div class='related-work'>A</div>", "<div title=\"class='menu'\">A</div>",
            "<p>A", "<div class=>A</div>", "<article>A</article>", "<i class=x>A</i>", "<!-- > --><div\nid='a>b'>A</div>"]
    gone = ["<div class='x menu'>A</div>", "<div id=\"site-ad\">A</div>", "<ul CLASS=comment-list><li>A</ul>", "<span role='navigation'>A</span>", "<nav>A</nav>"]
    for page in kept + gone:
        assert [(t, f) for t, f, _ in page_lines(page)] == [("A", page in gone)], page


@pytest.mark.parametrize("piece", ["<a", "<a ", "<a \"", "<a '>", "<a \">\"", "<title>", "<script>", "<div>", "<div class=menu>", "</x>", "<!--", "<!", "< ", "a=", "<p>x", "<b x=\"", "&am"])
@pytest.mark.parametrize("end", ["", ">", "\">'>"])
def test_a_megabyte_of_broken_markup_takes_seconds(piece, end):
    start = time.process_time()
    page_lines(piece * (1_000_000 // len(piece)) + end)
    assert time.process_time() - start < 12


def test_text_is_the_same_for_any_partitions_and_queries_tell_pages_apart(spark):
    """Small pages made up for the test; many sites share their first and last line."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        host = rng.choice(["a", "a", "a", "b", "c", f"d{i}"])
        url = f"http://{host}.example/{rng.choice(['x', 'y/z'])}?id={i}"
        rows.append((i, url, f"<p>Site {host}<p>Own {i}<p>{rng.choice(['Often', 'Seldom'])} said<p>End of {host}"))
    rows += [rows[0], (None, rows[1][1], "<p>again"), (500, None, None)]
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 8, 90):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
            found.append(sorted(((r.page_id, r.text, r.n_chars) for r in extract_text(table).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    texts = {i: t for i, t, _ in found[0]}
    assert all(f"Own {i}" in texts[i] for i in range(300))
    assert all("Site" not in texts[i] and "End of" not in texts[i] for i in range(1, 300) if "//a." in rows[i][1] or "//b." in rows[i][1])
