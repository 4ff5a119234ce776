import re

import numpy as np

from tracelab.llm import webpages
from tracelab.llm.webpages import blocks, main_texts, repeated_words

# The pages below are made up for these tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
{body}<section id="comments"><p>First!</p></section><form><p>Search here</p></form>
<footer>&copy; all rights</footer></body></html>"""


def test_markup_roles_and_references():
    html = PAGE.format(body="<article><h1>A &amp; B</h1><p>one\n  <b>two</b><br>three<p>&lt;four&gt; "
                            "<i>f</i>ive</p><aside>Related</aside></article>")
    assert blocks(html)[0] == ["A & B", "one two three", "<four> five"]
    assert blocks(None) == ([], []) and blocks("plain words") == (["plain words"], [False])


def test_repeated_runs_match_a_plain_search():
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 3, 300).astype(np.uint64)
    pages = np.repeat(np.arange(6), 50)
    runs = {}
    for i in range(300 - 7):
        if pages[i] == pages[i + 7]:
            runs.setdefault(tuple(tokens[i:i + 8]), set()).add(pages[i])
    want = np.zeros(300, int)
    for i in range(300 - 7):
        if pages[i] == pages[i + 7]:
            want[i:i + 8] = np.maximum(want[i:i + 8], len(runs[tuple(tokens[i:i + 8])]))
    assert (repeated_words(tokens, pages) == want).all()


def test_text_repeated_by_a_host_is_removed(spark):
    notice = "this site is run by volunteers and needs your help to stay online every month"
    rows = [(i, f"https://a.example.org/{i}", PAGE.format(
        body=f"<div><p>{notice}</p><p>story {i} " + " ".join(f"w{i}x{k}" for k in range(30)) + "</p></div>"))
        for i in range(20)]
    rows += [(100, None, None), (101, "nonsense", ""), (102, "https://b.example.org/", rows[0][2])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_texts(df).collect()}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got.values())
    assert all(got[i].text.startswith(f"story {i} w{i}x0") and "\n" not in got[i].text for i in range(20))
    assert got[100].text == got[101].text == "" and notice in got[102].text


def test_repeats_are_counted_over_the_whole_of_a_large_host(spark, monkeypatch):
    monkeypatch.setattr(webpages, "GROUP_PAGES", 20)
    often = "this site is run by volunteers and needs your help to stay online every month"
    seldom = "the editors thank all readers who sent in their letters during the long summer break"
    rows = []
    for i in range(200):
        story = f"story {i} " + " ".join(f"w{i}x{k}" for k in range(30))
        notes = [often] * (i < 21) + [seldom] * (i >= 181)
        rows.append((i, f"https://a.example.org/{i}", "".join(f"<p>{x}</p>" for x in [*notes, story])))
    # Copies of a page count once, so they do not make its text a repeated one.
    rows += [(1000 + i, f"https://a.example.org/copy{i}", rows[199][2]) for i in range(100)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in main_texts(df).collect()}
    assert len(got) == len(rows)
    assert not any(often in x for x in got.values())
    assert all(seldom in got[i] for i in [*range(181, 200), *range(1000, 1100)])
    assert all(f"story {i} w{i}x0" in got[i] for i in range(200))


def test_articles_are_whole(spark, sf001):
    """Everything inside the article element, as a plain regular expression reads it."""
    import html
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    want = {}
    for r in pages.collect():
        body = re.search("<article>(.*)</article>", r.html, re.S)[1]
        parts = re.split("</?(?:p|h1|h2|div|ul|li|article)>", body)
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br" in x else "", x)).split()) for x in parts]
        want[r.page_id] = "\n".join(p for p in parts if p)
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert got == want


def test_end_tags_may_be_left_out():
    def text(html):
        return blocks(html)[0]

    assert text('<div><p class="ad">Buy now<p>Real text of the page</div>') == ["Real text of the page"]
    assert text('<ul><li class="ad">Buy<li>One<ul><li>Inner</ul><li>Two</ul>') == ["One", "Inner", "Two"]
    assert text('<table><tr><td class="ad">Buy<td>a<td>b<tr><td>c</table>') == ["a b", "c"]
    assert text('<dl><dt class="promo">Buy<dd>Meaning</dl><p hidden>No<h2>Head</h2>') == ["Meaning", "Head"]
    assert text('<div class="ad"><p>Buy<p>now</div><p>Text') == ["Text"]


def test_names_that_describe_a_passage_keep_it():
    assert blocks('<article><p class="share-price">The share closed higher.</p>'
                  '<p id="reply-1865">They replied in 1865.</p><p class="ad-banner">Buy</p></article>')[0] == [
        "The share closed higher.", "They replied in 1865."]
