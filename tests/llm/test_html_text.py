"""Main text of pages whose markup and texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from remarklens.llm.html_text import Potentials, Tree, extract_main_text, marginals, parse

ARTICLE = [
    "This is the first paragraph of the story, which goes on for a while, and ends here.",
    "A second paragraph follows. It has two sentences &amp; a reference.",
    "The last one is shorter.",
]
BODY = "".join(f"<p>{p}</p>" for p in ARTICLE)
TEXT = " ".join(ARTICLE).replace("&amp;", "&")
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
INSETS = {
    "table": ("<table><thead><tr><th>Year</th><th>Sales</th></tr></thead><tr><td>2020</td><td>15</td></tr></table>", "Year Sales 2020 15"),
    "links": ("<ul><li><a href='/x'>First source</a></li><li><a href='/y'>Second source</a></li></ul>", "First source Second source"),
    "terms": ("<dl><dt>Term</dt><dd>Meaning of it</dd></dl>", "Term Meaning of it"),
    "figure": ("<figure><img src='/i'><figcaption>A view of the town</figcaption></figure>", "A view of the town"),
    "steps": ("<ol><li>one</li><li>two</li></ol>", "one two"),
}
PAGES = {
    "article": f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><article>{BODY}</article><footer>&copy; Some site</footer>",
    "named": f'<div class="menu">{MENU}</div><div class="cookie-notice">We use cookies.</div><div class="content">{BODY}</div><div id="footer">Some site</div>',
    "comments": f'<main>{BODY}<section class="comments"><h3>Comments</h3><div><p>What a nice story this is, I have read it twice, really.</p></div></section></main>',
    "form": f'<header>Some site</header><article>{BODY}</article><form>Get our letter <input><button>Go</button></form><aside>Other stories</aside>',
    "script": f'<script>document.write("<p>no text</p>")</script><article>{BODY}<script>x()</script></article><!-- <p>hidden</p> -->',
    "unclosed": f"<nav>{MENU}</nav><article>{BODY.replace('</p>', '')}<b></article>",
}
OPENINGS = [(f"{name} in {tag}", tag, inset) for name, (inset, _) in INSETS.items() for tag in ("article", 'div class="content"', "div")]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, name, page) for i, (name, page) in enumerate(PAGES.items())]
    rows += [(100, "null", None), (101, "empty", ""), (102, "null", None), (103, "blank", "<p> </p>")]
    around = f"<nav>{MENU}</nav>{{}}<aside>{INSETS['links'][0]}</aside><footer>Some site</footer>"
    rows += [(200 + i, name, around.format(f"<{tag}>{BODY}{inset}{BODY}</{tag.split()[0]}>")) for i, (name, tag, inset) in enumerate(OPENINGS)]
    frame = spark.createDataFrame([(*r, "old", 1) for r in rows], "page_id long, url string, html string, text string, id int")
    out = extract_main_text(frame)
    assert out.columns == ["page_id", "url", "id", "text"]
    assert extract_main_text(frame.limit(0)).count() == 0
    return {r["url"]: r["text"] for r in out.collect()}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(found, name):
    assert found[name] == TEXT


@pytest.mark.parametrize("name", [name for name, _, _ in OPENINGS])
def test_tables_and_lists_inside_an_article_stay(found, name):
    assert found[name] == f"{TEXT} {INSETS[name.split()[0]][1]} {TEXT}"


def test_pages_without_text(found):
    assert [found[n] for n in ("null", "empty", "blank")] == [""] * 3


def test_blocks_of_broken_markup():
    tree = parse("<div>a <b>b</b>c<br>d &lt;x&gt; &nbsp; e<p>f<p>g<table><tr><td>h<td>i</table>1 < 2<a href='x>j</a>")
    assert [t for _, t in tree.texts] == ["a bc d <x> e", "f", "g", "h", "i", "1 < 2j"]


def test_marginals_equal_the_sum_over_all_states():
    """On a small tree the messages give what adding up all combinations of states gives."""
    rng = np.random.default_rng(1)
    potentials = Potentials(np.log(rng.random((38, 2))), np.log(rng.random((34, 2, 2))))
    tree = Tree([-1, 0, 0, 1, 1, 2], [0, 1, 2, 16, 3, 16], [(0,), (1, 16), (2,), (20, 32), (3,), (21, 33)], [], [0] * 6)
    total = np.zeros((6, 2))
    for states in np.ndindex(*[2] * 6):
        weight = (0.99, 0.01)[states[0]] * np.exp(sum(potentials.features[f, s] for own, s in zip(tree.features, states) for f in own))
        for node in range(1, 6):
            weight *= np.exp(potentials.edges[tree.edges[node], states[tree.parents[node]], states[node]])
        total[np.arange(6), states] += weight
    assert marginals([tree, tree], potentials) == pytest.approx(np.tile(total[:, 1] / total.sum(axis=1), 2))
