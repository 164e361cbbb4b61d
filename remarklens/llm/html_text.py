"""The main text of web pages, found by a probabilistic model over the page's element tree.

Each element and each block of text of a page is a node that either belongs to
the article or doesn't. What a node looks like speaks for one or the other, and
so does the state of the node it stands in. Sum-product message passing, up the
tree and down again, turns both into the exact probability of every node, and
the blocks that are more likely than not part of the article are the text.

The potentials are counted on labelled pages: layouts of many kinds, written by
this module, that are filled with article text and other text of sampled pages.
"""

from __future__ import annotations

import html as entities
import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarklens.llm.words import slices
from remarklens.session import let_workers_import

SAMPLE_PAGES = 200
LABELLED_PAGES = 1500

# Comments and declarations, then tags: slash, name, attributes with quoted values.
_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_SKIPPED = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "select", "button", "object", "canvas", "audio", "video"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr param picture q ruby rt rp s samp small source span strike strong sub sup time track tt u var wbr".split())
_CLOSED_BY = {  # elements that end where one of these begins
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_KINDS = {
    "article": 1, "main": 1, "nav": 2, "menu": 2, "header": 3, "footer": 4, "aside": 5, "dialog": 5, "form": 6, "fieldset": 6,
    "p": 7, "blockquote": 7, "pre": 7, "h1": 8, "h2": 9, "h3": 9, "h4": 9, "h5": 9, "h6": 9, "ul": 10, "ol": 10, "dl": 10,
    "li": 11, "dt": 11, "dd": 11, "table": 12, "tbody": 12, "thead": 12, "tr": 12, "td": 12, "th": 12, "figure": 13, "figcaption": 13, "address": 13,
}
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_OTHER_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:nav|navigation|navbar|menu|header|masthead|topbar|foot|footer|side|sidebar|aside|complementary|ad|ads|advert\w*|banner|promo\w*|sponsor\w*|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|search|form|social|share|sharing|related|recommend\w*|"
    r"widget|breadcrumbs?|pagination|pager|copyright|legal|toc|tags|comments?|commentlist|discussion|repl(?:y|ies)|respond|disqus|reviews?)(?![a-z])"
)
_MAIN_NAME = re.compile(r"(?<![a-z])(?:article|articlebody|content|main|post|entry|story|body|text|blog)(?![a-z])")
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?until)|display\s*:\s*none""", re.I)
_LABEL = re.compile(r'data-label="(\d)"')
# Features: 16 kinds of element, 4 kinds of name, then length, link share and ending of a text block.
_NAME, _LENGTH, _LINKS, _ENDING, _FEATURES = 16, 20, 32, 36, 38
# The items of a list or table resemble each other, so only the first few speak for or against it; the rest have a feature that says nothing.
_TELLING_ITEMS, _SILENT = 4, _FEATURES
# Edges differ by the lower node's kind (16: text), and by whether it stands in something named like no article.
_EDGES, _OUTSIDE = 34, 17


class Tree(NamedTuple):
    """Nodes in page order, each after its parent (-1: none). ``edges`` tells which potentials join a node to its parent."""

    parents: list[int]
    edges: list[int]
    features: list[tuple[int, ...]]
    texts: list[tuple[int, str]]
    labels: list[int]


def parse(page: str) -> Tree:
    """The elements and text blocks of a page, however badly it is nested.

    A block is text that no block-level tag interrupts; its references are
    decoded and its white space is single blanks.
    """
    tree = Tree([-1], [0], [(0,)], [], [0])
    stack = [("", 0, 0)]
    n_items: dict[int, int] = {}
    silent: set[int] = set()
    run: list[str] = []
    linked = link_level = 0
    in_link = False
    at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            share = linked / len(text)
            tree.texts.append((len(tree.parents), text))
            tree.parents.append(stack[-1][1])
            tree.edges.append(16 + stack[-1][2])
            tree.features.append((_SILENT,) if stack[-1][1] in silent else (_LENGTH + min(len(text).bit_length(), 11), _LINKS + (share > 0) + (share > 0.4) + (share > 0.8), _ENDING + (text[-1] in ".!?…\"”»。")))
            tree.labels.append(tree.labels[stack[-1][1]])
        linked = 0

    def cut_to(depth: int) -> None:
        nonlocal in_link
        del stack[depth:]
        in_link = in_link and link_level <= len(stack)

    while True:
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            text = entities.unescape(text) if "&" in text else text
            run.append(text)
            linked += len(text) * in_link
        if not found:
            break
        at = found.end()
        slash, name, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if name is None:
            continue
        name = name.lower()
        if name in _SKIPPED:
            if not slash and not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page) if name in ("script", "style", "textarea") else at
        elif name in _INLINE:
            if name == "a":
                in_link, link_level = not slash, len(stack)
        elif name == "br":
            run.append(" ")
        elif slash:
            close_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                cut_to(depth)
        else:
            close_block()
            if stack[-1][0] == "p":
                cut_to(len(stack) - 1)
            if name in _CLOSED_BY:
                ended, within = _CLOSED_BY[name]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in within:
                        break
                    if stack[i][0] in ended:
                        cut_to(i)
                        break
            if name == "hr":
                continue
            kind, (_, parent, outside) = _KINDS.get(name, 0), stack[-1]
            named = _name_kind(attributes) if attributes else 0
            stack.append((name, len(tree.parents), _OUTSIDE if named > 1 else 0 if named or kind == 1 else outside))
            tree.parents.append(parent)
            # What is named like another part may leave the article wherever a div may, a list of comments for one.
            tree.edges.append((0 if named > 1 and kind != 1 else kind) + outside)
            if name in _CLOSED_BY:
                n_items[parent] = n_items.get(parent, 0) + 1
            if parent in silent or n_items.get(parent, 0) > _TELLING_ITEMS:
                silent.add(len(tree.features))
            tree.features.append((_SILENT,) if len(tree.features) in silent else (kind, _NAME + named))
            label = _LABEL.search(attributes) if attributes else None
            tree.labels.append(int(label[1]) if label else tree.labels[parent])
    close_block()
    return tree


def _name_kind(attributes: str) -> int:
    """0: no telling name, 1: named like an article, 2: like something else, 3: not shown."""
    if _HIDDEN.search(attributes):
        return 3
    names = " ".join("".join(m) for m in _ATTRIBUTE.findall(attributes)).lower()
    return 2 if _OTHER_NAME.search(names) else 1 if _MAIN_NAME.search(names) else 0


class Potentials(NamedTuple):
    """Logarithms: of a feature given the state, and of a state given the parent's, by kind of node."""

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def counted(cls, trees: list[Tree]) -> Potentials:
        features = np.full((_FEATURES + 1, 2), 0.5)
        # Where no labelled page leaves the article, a list of links mustn't either, though it looks like a menu.
        edges = np.full((_EDGES, 2, 2), 1e-9)
        for tree in trees:
            for parent, kind, own, label in zip(tree.parents, tree.edges, tree.features, tree.labels):
                for feature in own:
                    features[feature, label] += 1
                if parent >= 0:
                    edges[kind, tree.labels[parent], label] += 1
        for low, high in ((0, _NAME), (_NAME, _LENGTH), (_LENGTH, _LINKS), (_LINKS, _ENDING), (_ENDING, _FEATURES)):
            features[low:high] /= features[low:high].sum(axis=0)
        features[_SILENT] = 1
        # The kind of node is already in the features; here it only tells how strongly a node follows its parent.
        return cls(np.log(features), np.log(edges / edges.sum(axis=2, keepdims=True)))


def marginals(trees: list[Tree], potentials: Potentials) -> np.ndarray:
    """The probability that each node belongs to the article, for all trees one after another."""
    sizes = [len(t.parents) for t in trees]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parents = np.fromiter((p for t in trees for p in t.parents), np.int64, len(first))
    parents = np.where(parents < 0, -1, parents + first)
    kinds = np.fromiter((k for t in trees for k in t.edges), np.int64, len(first))
    counts = np.fromiter((len(f) for t in trees for f in t.features), np.int64, len(first))
    flat = np.fromiter((f for t in trees for own in t.features for f in own), np.int64, counts.sum())
    own = np.add.reduceat(potentials.features[flat], np.cumsum(counts) - counts, axis=0)
    levels, level = [], np.flatnonzero(parents < 0)
    by_parent = np.argsort(parents, kind="stable")
    begin, end = (np.searchsorted(parents[by_parent], np.arange(len(parents)), side=s) for s in ("left", "right"))
    while len(level):
        levels.append(level)
        n = end[level] - begin[level]
        level = by_parent[np.repeat(begin[level], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    below, above, sent = own.copy(), np.zeros_like(own), np.zeros_like(own)
    above[levels[0]] = np.log([0.99, 0.01])  # a page as a whole is no article
    for level in reversed(levels[1:]):
        edge = potentials.edges[kinds[level]]  # node, parent's state, own state
        sent[level] = np.logaddexp(*(edge[:, :, s] + below[level, s, None] for s in (0, 1)))
        np.add.at(below, parents[level], sent[level])
    for level in levels[1:]:
        rest = below[parents[level]] + above[parents[level]] - sent[level]
        edge = potentials.edges[kinds[level]]
        above[level] = np.logaddexp(*(edge[:, s, :] + rest[:, s, None] for s in (0, 1)))
    belief = below + above
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))


def main_texts(pages: list[str], potentials: Potentials) -> list[str]:
    trees = [parse(p) for p in pages]
    chosen = marginals(trees, potentials) > 0.5
    first, out = 0, []
    for tree in trees:
        out.append(" ".join(text for node, text in tree.texts if chosen[first + node]))
        first += len(tree.parents)
    return out


class _Layouts:
    """Writes labelled pages: articles among the other parts of a page, with telling, plain or no names."""

    OTHER = {
        "nav": ("nav", "menu"), "header": ("site-header", "top"), "footer": ("footer", "bottom"), "aside": ("sidebar", "related"),
        "form": ("newsletter-form", "search"), "div": ("ad", "cookie-notice", "comments", "share", "promo"),
    }

    def __init__(self, articles: list[list[str]], others: list[str]):
        self.random = random.Random(7)
        self.articles = articles
        self.others = others

    def part(self, tag: str) -> str:
        """A menu, notice, form, advert, footer or a column of reader comments."""
        rng = self.random
        name = rng.choice(self.OTHER[tag])
        if name == "comments":
            body = "".join(f"<div><p>{p}</p></div>" for p in rng.sample(rng.choice(self.articles), 1) * rng.randint(1, 4))
        elif tag == "nav" or rng.random() < 0.3:
            body = "<ul>" + "".join(f'<li><a href="/">{w}</a></li>' for w in rng.choice(self.others).split()[:8]) + "</ul>"
        else:
            body = rng.choice(["{}", "<p>{}</p>", '<a href="/">{}</a>']).format(rng.choice(self.others))
        if rng.random() < 0.4:
            heading = rng.choice(["h2", "h3", "h4"])
            body = f"<{heading}>{' '.join(rng.choice(self.others).split()[:3])}</{heading}>{body}"
        if tag != "div" and name != "comments" and rng.random() < 0.4:
            return f'<{tag} data-label="0">{body}</{tag}>'
        wrapper = rng.choice([tag, "div", "section"])
        return f'<{wrapper} data-label="0" {rng.choice(["class", "id"])}="{name}">{body}</{wrapper}>'

    def inset(self, words: list[str]) -> str:
        """A table, list, figure or sample that belongs to an article; its pieces are as short as those of a menu."""
        rng = self.random
        pieces = [" ".join(words[i : i + rng.randint(1, 4)]) for i in range(0, min(len(words), 40), 4)]
        kind = rng.choice(["table", "links", "links", "ul", "ol", "dl", "figure", "pre"])
        if kind == "table":
            rows = ["".join(f"<td>{c}</td>" for c in pieces[i : i + 2]) for i in range(0, len(pieces), 2)]
            head = f"<thead><tr>{rows[0].replace('td>', 'th>')}</tr></thead>" if rows and rng.random() < 0.5 else ""
            body = "".join(f"<tr>{r}</tr>" for r in rows)
            return f"<table>{head}{f'<tbody>{body}</tbody>' if rng.random() < 0.5 else body}</table>"
        if kind == "links":
            return "<ul>" + "".join(f'<li><a href="/">{c}</a></li>' for c in pieces) + "</ul>"
        if kind == "dl":
            return "<dl>" + "".join(f"<dt>{c}</dt><dd>{c}</dd>" for c in pieces) + "</dl>"
        if kind == "figure":
            return f'<figure><img src="/"><figcaption>{" ".join(pieces[:3])}</figcaption></figure>'
        if kind == "pre":
            return f"<pre>{' '.join(pieces)}</pre>"
        return f"<{kind}>" + "".join(f"<li>{c}</li>" for c in pieces) + f"</{kind}>"

    def article(self) -> str:
        rng = self.random
        parts = []
        for i, text in enumerate(rng.choice(self.articles)):
            draw = rng.random()
            if i == 0:
                parts.append(f"<h1>{text[:80]}</h1>")
            elif draw < 0.05:
                parts.append(f"<h2>{text[:40]}</h2>")
            elif draw < 0.1:
                parts.append("<ul>" + "".join(f"<li>{s}</li>" for s in text.split(". ")) + "</ul>")
            elif draw < 0.15:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif draw < 0.2:
                parts.append(f'<p><a href="/">{text[:30]}</a>{text[30:]}</p>')
            elif draw < 0.25:
                parts.append(f"<p>{text[: rng.randint(3, 40)]}</p>")
            elif draw < 0.5:
                parts.append(self.inset(text.split()))
            parts.append(f"<p>{text}</p>")
        if rng.random() < 0.2:
            parts.insert(rng.randint(1, len(parts)), self.part(rng.choice(["div", "div", "nav", "aside", "form", "footer"])))
        opening = rng.choice(["<article{}>", "<article{}>", "<main{}>", '<div{} class="content">', '<div{} id="post">', "<div{}>", '<section{} class="entry">'])
        return opening.format(' data-label="1"') + "".join(parts) + "</" + opening[1:].split("{")[0] + ">"

    def page(self) -> str:
        rng = self.random
        if rng.random() < 0.05:  # nothing but text
            return f'<body data-label="1">{"<hr>".join(rng.choice(self.articles))}</body>'
        before = [self.part(t) for t in ("header", "nav", "div", "aside") if rng.random() < 0.6]
        after = [self.part(t) for t in ("div", "aside", "form", "div", "footer") if rng.random() < 0.6]
        body = "".join([*before, self.article(), *after])
        return f"<html><body>{body if rng.random() < 0.6 else f'<div>{body}</div>'}</body></html>"


def train(pages: list[str]) -> Potentials:
    """Potentials from labelled layouts, filled with the text of ``pages``.

    What stands in an ``article`` or ``main`` element serves as article text; on
    pages without one, blocks of 100 and more characters do.
    """
    articles, others = [], []
    for tree in map(parse, pages):
        marked = [False] * len(tree.parents)
        for i, (parent, kind) in enumerate(zip(tree.parents, tree.edges)):
            marked[i] = kind % _OUTSIDE == 1 or parent >= 0 and marked[parent]
        inside = [entities.escape(t) for n, t in tree.texts if (marked[n] if any(marked) else len(t) >= 100)]
        articles += [inside] if inside else []
        others += [entities.escape(t) for n, t in tree.texts if not marked[n] and len(t) < 200]
    layouts = _Layouts(articles or [["Title", "A sentence of an article. " * 8]], others or ["Home About Contact", "Subscribe to our news"])
    return Potentials.counted([parse(layouts.page()) for _ in range(LABELLED_PAGES)])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of ``html_col``.

    Blocks of the article stand in page order, one blank apart; menus, headers,
    footers, sidebars, notices, adverts, forms and comments are left out. A null
    or empty page, and one without an article, has an empty text. Broken markup
    is read as far as it goes. A column named ``text`` is replaced, other columns
    and repeated rows stay. The model is trained on the text of SAMPLE_PAGES
    pages, chosen by a hash of their ids.
    """
    let_workers_import(pages.sparkSession)
    ids = pages.select(F.col(id_col).alias("id")).filter("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PAGES)
    named = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    sample = named.join(F.broadcast(ids.distinct()), "id").filter("html IS NOT NULL").orderBy(F.xxhash64("id"), "html").limit(SAMPLE_PAGES).collect()
    potentials = pages.sparkSession.sparkContext.broadcast(train([r["html"] for r in sample]))
    kept = [f for f in pages.schema.fields if f.name not in (html_col, "text")]

    def run(batches):
        for batch in batches:
            for start, part in slices(batch.column(len(kept))):
                texts = main_texts([p or "" for p in part.to_pylist()], potentials.value)
                own = batch.slice(start, len(texts)).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], names=[*(f.name for f in kept), "text"])

    schema = T.StructType([*kept, T.StructField("text", T.StringType())])
    return pages.select(*[f"`{f.name}`" for f in kept], html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
