"""Extracts the main text of web pages with gradient-boosted trees over the
elements of their document trees.

The trees give every element's probability to belong to the article, given
that its parent does.  Decoding is hierarchical, from the page down: whatever
stands inside a dropped element is dropped too.

The trees learn from pages that this module makes up from common page parts,
whose role is known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.trees import Trees, fit_trees

VOID = set("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = set("script style template noscript noframes title svg iframe object canvas math".split())
#: An opening tag ends an open paragraph, or an open element of its own kind.
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDS_OWN = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}

#: Tokens of class, id and role that speak for or against an article.
FOR = set("article body content entry main post story text".split())
AGAINST = set("ad ads advert advertisement alert author banner bar breadcrumb button comment comments consent cookie disqus footer form header "
              "login menu meta modal nav navigation newsletter notice pager popup promo related share sharing sidebar signup social "
              "sponsor sponsored subscribe tags toolbar widget".split())

#: Long tokens also count at the start of a name, as in ``commentlist``.
_LONG_AGAINST = tuple(t for t in sorted(AGAINST) if len(t) > 6)

_KINDS = ["article main", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "nav menu", "header", "footer", "aside",
          "form button input select textarea fieldset label", "div section", "table tbody thead tr td th", "blockquote pre figure figcaption", "html body"]
_KIND = {tag: i for i, tags in enumerate(_KINDS) for tag in tags.split()}


class Element:
    __slots__ = ("tag", "attrs", "parent", "children", "parts", "own", "text", "linked", "count")

    def __init__(self, tag: str, attrs: list, parent: Element | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list[Element] = []
        self.parts: list[str | Element] = []   # text and block elements in page order
        self.own = self.text = self.linked = 0  # characters: direct, in the subtree, in its links
        self.count = 1


class _Tree(HTMLParser):
    """Block elements of a page, with inline markup resolved to plain text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", [], None)
        self.elements = [self.root]
        self.hidden: list[str] = []
        self.links = 0

    def parse_html_declaration(self, i: int) -> int:
        """As in browsers, ``<![`` begins a comment that the next ``>`` ends;
        only drawings and formulas hold character data."""
        drawn = self.hidden[:1] in (["svg"], ["math"]) and self.rawdata.startswith("<![CDATA[", i)
        if self.rawdata.startswith("<![", i) and not drawn:
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            if tag == self.hidden[0] and tag not in VOID:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.at.parts.append("\n")
        elif tag in VOID:
            self.at.parts.append(Element(tag, [], self.at))
        elif tag == "html":
            self.root.attrs = attrs
        elif tag == "head":  # all it may hold is hidden or void, and its end tag may be missing
            pass
        else:
            if tag in _ENDS_P:
                self._close("p", ())
            if tag in _ENDS_OWN:
                self._close(tag, _ENDS_OWN[tag])
            self.links = 0
            new = Element(tag, attrs, self.at)
            self.at.children.append(new)
            self.at.parts.append(new)
            self.elements.append(new)
            self.at = new

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def _close(self, tag: str, within: tuple) -> None:
        """Ends the innermost open ``tag``, unless one of ``within`` is nearer."""
        at = self.at
        while at.parent is not None and at.tag != tag:
            if at.tag in within or (tag == "p" and at.tag not in _KIND):
                return
            if tag == "p":
                return
            at = at.parent
        if at.parent is not None:
            self.at = at.parent

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
            elif tag == "head" or tag == "html":
                self.hidden.clear()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in VOID:
            self._close(tag, ())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.at.parts.append(data)
            if not data.isspace():
                self.at.own += len(data)
                self.at.linked += len(data) * (self.links > 0)


def parse(html: str) -> list[Element]:
    """The page's block elements, parents before children."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    for e in reversed(tree.elements):
        e.text += e.own
        if e.parent is not None:
            e.parent.text += e.text
            e.parent.linked += e.linked
            e.parent.count += e.count
    return tree.elements


#: Counts and sizes enter as logarithms.
_SIZES = [-10, -9, -7]


def _attribute_tokens(attrs: list) -> tuple[int, int]:
    tokens = [t for k, v in attrs if k in ("class", "id", "role") and v for t in re.split(r"[^a-z]+", v.lower())]
    return sum(t in FOR for t in tokens), sum(t in AGAINST or t.startswith(_LONG_AGAINST) for t in tokens)


def features(pages: list[list[Element]]) -> np.ndarray:
    """A row per element of each page: its kind, then depth, characters in its
    subtree and its own, share in links, characters per element, attribute
    tokens for and against, children, siblings, share of its parent's
    characters, and whether an article stands above it."""
    rows, kinds = [], []
    for elements in pages:
        above: dict[Element, tuple[int, bool]] = {}
        for e in elements:
            up, kind = e.parent, _KIND.get(e.tag, len(_KINDS))
            depth, inside = above[up] if up is not None else (0, False)
            above[e] = depth + 1, inside or kind == 0
            kinds.append(kind)
            rows.append((depth, e.text, e.own, e.linked / (e.text or 1), e.text / e.count, *(_attribute_tokens(e.attrs) if e.attrs else (0, 0)), len(e.children),
                         len(up.children) if up is not None else 0, e.text / (up.text or 1) if up is not None else 1, inside))
    out = np.zeros((len(rows), len(_KINDS) + 1 + 11))
    out[np.arange(len(rows)), kinds] = 1
    out[:, -11:] = rows
    out[:, _SIZES] = np.log1p(out[:, _SIZES])
    return out


def decode(elements: list[Element], probability: np.ndarray) -> set[Element]:
    """The elements that are likely kept and stand in kept ones only.  The page
    itself always is."""
    kept = {elements[0]}
    for e, p in zip(elements, probability.tolist()):
        if p >= 0.5 and e.parent in kept:
            kept.add(e)
    return kept


def blocks(elements: list[Element], kept: set[Element]) -> list[str]:
    """Runs of text between block tags in kept elements, in page order."""
    out, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    todo: list = [elements[0]]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            end()
        else:
            end()
            todo.append(None)
            if part in kept:
                todo.extend(reversed(part.parts))
    end()
    return out


def made_up_page(rng: random.Random) -> str:
    """A page from common parts; ``data-keep`` marks what belongs to the article."""
    say = lambda a, b: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(rng.randint(a, b))).capitalize() + "."
    links = lambda: "<ul>" + "".join(f"<li><a href=x>{say(1, 3)}</a></li>" for _ in range(rng.randint(2, 12))) + "</ul>"
    named = lambda tag, names, inner: f'<{tag} {rng.choice(["class", "id"])}="{rng.choice(names)}">{inner}</{tag}>'
    top = [f"<nav>{links()}</nav>", f"<header><h1>{say(1, 5)}</h1>{links()}</header>", named("div", ["menu", "nav main-nav", "breadcrumb"], links()),
           named("div", ["cookie-notice", "banner", "notice", "alert"], f"<p>{say(3, 40)}</p><button>{say(1, 2)}</button>"),
           named("div", ["ad", "ads", "advert", "sponsored"], say(2, 40))]
    side = [f"<aside><h2>{say(1, 4)}</h2><p>{say(3, 60)}</p></aside>", named("div", ["sidebar", "widget", "related", "promo"], f"<h3>{say(1, 4)}</h3><p>{say(3, 60)}</p>{links()}"),
            f"<form><label>{say(1, 5)}</label><input><button>{say(1, 2)}</button></form>", named("div", ["newsletter", "share", "social"], f"<p>{say(2, 20)}</p>"),
            named("div", ["ad", "advert"], f"<p>{say(2, 60)}</p>")]
    talk = [named(rng.choice(["div", "section"]), ["comments", "comment-list"],
                  "".join(f'<div class="comment"><p>{say(3, 80)}</p></div>' for _ in range(rng.randint(1, 5))))]
    low = [f"<footer>{say(2, 20)}</footer>", f"<footer><p>{say(2, 30)}</p>{links()}</footer>", named("div", ["footer", "site-footer"], say(2, 20))]
    some = lambda parts, most: "".join(rng.sample(parts, rng.randint(0, min(most, len(parts)))))
    k = " data-keep"
    longest = rng.choice([1, 2, 20, 160])
    body = [f"<p{k}>{say(1, longest)}</p>" for _ in range(rng.randint(1, 14) if longest > 1 else 1)]
    body += [x for x in (f"<ul{k}>" + f"<li{k}>{say(1, 25)}</li>" * 3 + "</ul>", f"<blockquote{k}><p{k}>{say(3, 40)}</p></blockquote>", f"<h2{k}>{say(1, 6)}</h2>",
                         f"<pre{k}>{say(3, 30)}</pre>", f"<table{k}><tr{k}><td{k}>{say(1, 5)}</td><td{k}>{say(1, 5)}</td></tr></table>", f"<div{k}>{say(3, 90)}</div>") if rng.random() < (0.3 if longest > 1 else 0)]
    rng.shuffle(body)
    inner = (f"<h1{k}>{say(1, 10)}</h1>" if rng.random() < 0.8 else "") + "".join(x + (some(side, 1) if rng.random() < 0.08 else "") for x in body)
    inner += some(talk, 1) if rng.random() < 0.3 else ""
    tag, names = rng.choice([("article", ""), ("article", ' class="post"'), ("main", ""), ("div", ' class="content"'), ("div", ' id="article-body"'), ("section", ' class="entry"')])
    page = some(top, 3) + f"<{tag}{names}{k}>{inner}</{tag}>" + some(side, 2) + some(talk, 1) + some(low, 2)
    if rng.random() < 0.4:
        page = f'<div class="{rng.choice(["wrapper", "page", "container"])}"{k}>{page}</div>'
    return f"<html{k}><body{k}>{page}</body></html>"


def fit_pages(pages: int = 400, seed: int = 3) -> Trees:
    """Learns from the elements of made-up pages whose parents are kept."""
    rng = random.Random(seed)
    trees = [parse(made_up_page(rng)) for _ in range(pages)]
    marked = {e for t in trees for e in t if any(k == "data-keep" for k, _ in e.attrs)}
    use = np.array([e.parent in marked for t in trees for e in t])
    y = np.array([e in marked for t in trees for e in t], float)
    return fit_trees(features(trees)[use], y[use], trees=40, depth=4)


def extract_text(pages: DataFrame, *, page_id: str = "page_id", html: str = "html", keep: Sequence[str] = (),
                 model: Trees | None = None) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, the columns named in ``keep``, and
    ``text``, the article's blocks joined by an empty line; empty for null and
    for pages without an article."""
    model = model or fit_pages()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                trees = [parse(h or "") for h in part.column("html").to_pylist()]
                ends = np.cumsum([len(t) for t in trees])
                p = model.probability(features(trees))
                texts = ["\n\n".join(blocks(t, decode(t, own))) for t, own in zip(trees, np.split(p, ends[:-1]))]
                yield pa.record_batch([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(page_id, *keep).alias("row"), F.col(html).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row {kind}, text string").select("row.*", "text")
