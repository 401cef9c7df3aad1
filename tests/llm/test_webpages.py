"""Main text of web pages made up for these tests."""

import itertools
import random

from rivulet.llm.webpages import extract_text, page_lines, shared_lines


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><article>";</script></head>
    <body class="with-sidebar"><header>Site</header><nav><ul><li>Home</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <ARTICLE class="post"><header><h1>Tom &amp; Ann</h1></header><p><b>First\n   pa</b>rt.<br><p title="a > b">x &lt; y, 5 < 6
    <form><p>Mail?</form><aside>More</aside><div id="cookieNotice">Agree</div>
    <section class="comment-list"><article>Great!</article></section><p>End</article><footer>&copy; us</footer>"""
    assert page_lines(page) == (["Tom & Ann", "First part.", "x < y, 5 < 6", "End"], True)


def test_unclosed_and_odd_markup():
    assert page_lines("") == ([], False)
    assert page_lines("plain &nope; text") == (["plain &nope; text"], False)
    assert page_lines("<article><div class=ad>never closed<p>lost</article><p>after") == (["after"], False)
    assert page_lines("<p>a<script>never closed") == (["a"], False)
    assert page_lines("<p>a <!-- never closed") == (["a"], False)
    assert page_lines('<p>a<a href="never closed>b</a>') == (["ab"], False)
    assert page_lines("<p>" + "word " * 400_000) == ([("word " * 400_000).strip()], False)


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        return max(n for n in range(len(a) + 1) for c in itertools.combinations(a, n) if inside(c, b))

    def inside(part, whole):
        rest = iter(whole)
        return all(x in rest for x in part)

    rnd = random.Random(3)
    for _ in range(300):
        a, b = ([rnd.choice("abcd") for _ in range(rnd.randint(0, 8))] for _ in "ab")
        found = shared_lines(a, b)
        assert found == sorted(set(found)) and len(found) == longest(a, b) and inside([a[i] for i in found], b)


def test_lines_shared_with_neighbours_go(spark):
    def page(*lines):
        return "".join(f"<div>{line}</div>" for line in lines)

    rows = [(i, f"https://News.example/{i:03d}?x=1", page("Menu", f"Story {i}.", f"It goes on, {i}.", "Contact")) for i in range(40)]
    rows += [(100 + i, f"http://copies.example/{i}", page("Menu", "One text.", "Its end.")) for i in range(3)]
    rows += [(200, "http://alone.example/", page("Menu", "Alone.")), (201, None, page("Menu")), (202, "no address", None),
             (203, "http://alone.example/", "<article>Menu</article>"), (None, "http://null.example", "<p>x"), (200, None, "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id int, url string, html string, at string").repartition(4)
    got = sorted(((r.page_id, r.url, r.lines) for r in extract_text(pages).collect()), key=str)
    want = [(i, url, [f"Story {i}.", f"It goes on, {i}."]) for i, url, _ in rows[:40]]
    want += [(i, url, ["Menu", "One text.", "Its end."]) for i, url, _ in rows[40:43]]
    want += [(200, "http://alone.example/", ["Menu", "Alone."]), (201, None, ["Menu"]), (202, "no address", []),
             (203, "http://alone.example/", ["Menu"]), (None, "http://null.example", ["x"]), (200, None, [])]
    assert got == sorted(want, key=str)
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_without_a_line_of_their_own_go(spark):
    # Stories made up for the test; each page also lists others as articles, which nothing but its neighbours tells apart.
    def page(i):
        return f"<article><h2>Most read</h2><p>Rain ahead</article><article><h1>Story {i}</h1><p>As we said.</article><article>Rain ahead</article>"

    rows = [(i, f"https://news.example/{i:03d}", page(i)) for i in range(20)]
    rows += [(100 + i, f"https://short.example/{i}", f"<main>Closed today.{'<p>Open again.' * i}</main>") for i in range(3)]
    got = {r.page_id: r.lines for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: [f"Story {i}", "As we said."] for i in range(20)} | {100 + i: ["Closed today."] + ["Open again."] * i for i in range(3)}
