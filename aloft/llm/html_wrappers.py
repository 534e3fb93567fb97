"""Main text of web pages, by wrappers inferred from pages of the same host.

A few pages of each host are aligned token by token into one union-free regular
expression: equal tags and texts stay, differing texts become slots, a run that
repeats becomes a repeated group and tags without a partner an optional one. The
wrapper tells a host's fixed texts from its content and names the element that
holds all of the content. Every page is then read in full through its host's wrapper.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.texts import sized

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</\1\s*>|$)|<[!?][^<>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",  # without a way back, so that unclosed tags take linear time
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article's text.
OUTSIDE = frozenset("nav footer aside form button select menu dialog head".split())
#: Class, id and role names of what is never part of an article, however long.
APART = frozenset(
    "ad ads advert advertisement banner comment comments consent cookie cookies newsletter notice notices popup promo related share sharing social sponsor "
    "sponsored subscribe".split()
)
#: Names of a page's layout. An element that holds most of the text is no surrounding one for all that.
LAYOUT = frozenset("breadcrumb breadcrumbs footer masthead menu nav navbar navigation sidebar widget".split())
AROUND = APART | LAYOUT
#: What such a name may be joined with, as in "share-buttons" or "site-footer". Others, as in "has-sidebar", say something else.
JOINED = frozenset(
    "area bar block bottom box buttons container form global header icons inner items left links list main menu page panel posts primary right secondary "
    "section signup site slot top unit wrap wrapper".split()
)


DEPTH = 512  # elements nested deeper count as part of the one above them


@dataclass
class Node:
    """A token of a wrapper: an element's block of text at a place, fixed or a slot."""

    path: str
    text: str | None  # None: a slot
    size: int
    optional: bool = False
    repeated: bool = False


@dataclass(frozen=True)
class Wrapper:
    """What a page is read by: the ``region`` that holds the content, and ``fixed`` texts (path and text)."""

    region: str = ""
    fixed: frozenset = field(default_factory=frozenset)


def set_apart(tag: str, inside: bool) -> bool:
    """Whether an element surrounds the article by its kind; a header inside an article may hold its title."""
    return tag in OUTSIDE or tag == "header" and not inside


def named_around(tag: str, attributes: str, names: frozenset[str] = AROUND) -> bool:
    """Whether one of the element's whole names says that it surrounds the article, by one of ``names``."""
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    own = (n for m in NAMED.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split())
    return any(not names.isdisjoint(parts) and parts <= AROUND | JOINED for n in own if (parts := set(re.split(r"[^a-z]+", n)) - {""}))


def blocks(page: str, shown: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """The page's blocks of text outside surrounding elements, each with its element's path, decoded and trimmed.

    An element that holds most of the text is no surrounding one if only a layout
    name says so; the page is read again with the places of such elements in
    ``shown``. Comments, notices and adverts stay out whatever their size.
    """
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, whether it surrounds, and whether by a layout name
    opened: Counter = Counter()  # tags in the stack
    paths = [""]  # of the elements in the stack
    parts: list[str] = []
    hidden, last = 0, 0
    apart = 0  # open elements that surround whatever their size
    named: list[int] = []  # places of the open ones that surround by a layout name
    sizes: Counter = Counter()  # of the text in each of them, by place
    total = 0  # size of all text but that in elements that surround whatever their size

    def close_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((paths[-1], text))
        parts.clear()

    def count(text: str) -> None:
        nonlocal total
        if not apart and (size := len(text.strip())):
            total += size
            if named:
                sizes[named[-1]] += size

    def leave() -> None:
        nonlocal hidden, apart
        tag, around, by_layout = stack.pop()
        opened[tag] -= 1
        hidden -= around
        apart -= around and not by_layout
        if by_layout:
            at = named.pop()
            if named:
                sizes[named[-1]] += sizes[at]
        paths.pop()

    for m in TOKEN.finditer(page):
        if not hidden:
            parts.append(page[last : m.start()])
        count(page[last : m.start()])
        last = m.end()
        closing, tag, attributes = m.group(2), (m.group(3) or "").lower(), m.group(4)
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br" and not hidden:
                parts.append(" ")
            if tag in VOID or not (closing or attributes):
                continue
            if not closing and not named_around(tag, attributes) or closing and not opened[tag]:
                continue
        else:
            close_block()
        if closing:
            if opened[tag]:
                while stack[-1][0] != tag:
                    leave()
                leave()
        elif tag not in VOID and not attributes.endswith("/") and len(stack) < DEPTH:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == tag:
                leave()  # its end tag may be left out
            always = set_apart(tag, opened["article"] + opened["main"] > 0) or named_around(tag, attributes, APART)
            by_layout = not always and m.start() not in shown and named_around(tag, attributes, LAYOUT)
            label = ".".join([tag, *sorted(x for k in NAMED.finditer(attributes) for x in "".join(filter(None, k.groups())).split())][:3])
            stack.append((tag, always or by_layout, by_layout))
            opened[tag] += 1
            paths.append(paths[-1] if tag in INLINE else f"{paths[-1]}/{label}".lstrip("/"))
            hidden += always or by_layout
            apart += always
            if by_layout:
                named.append(m.start())
    if not hidden:
        parts.append(page[last:])
    count(page[last:])
    close_block()
    while stack:
        leave()
    most = frozenset(at for at, n in sizes.items() if 2 * n > total)
    return blocks(page, shown | most) if most else found


def folded(page: str) -> list[Node]:
    """The page's blocks as nodes, where neighbours of one path become a repeated group."""
    nodes: list[Node] = []
    for path, text in blocks(page):
        if nodes and nodes[-1].path == path:
            nodes[-1] = Node(path, None, nodes[-1].size + len(text), repeated=True)
        else:
            nodes.append(Node(path, text, len(text)))
    return nodes


def align(wrapper: list[Node], page: list[Node]) -> list[Node]:
    """The wrapper widened so that it also describes the page."""
    out: list[Node] = []
    for kind, a, b, c, d in SequenceMatcher(None, [n.path for n in wrapper], [n.path for n in page], autojunk=False).get_opcodes():
        if kind == "equal":
            for old, new in zip(wrapper[a:b], page[c:d]):
                out.append(Node(old.path, old.text if old.text == new.text else None, old.size + new.size, old.optional, old.repeated or new.repeated))
        else:
            out += [Node(n.path, n.text, n.size, True, n.repeated) for n in [*wrapper[a:b], *page[c:d]]]
    return out


def common_ancestor(paths: list[str]) -> str:
    """The path of the lowest element that holds all the given ones; empty for none."""
    together = zip(*(p.split("/") for p in paths))
    return "/".join(level[0] for level in itertools.takewhile(lambda level: len(set(level)) == 1, together))


def infer(pages: list[str]) -> Wrapper:
    """The wrapper of a host's pages. Fixed texts need three differing pages that all share them."""
    seen = [f for f in map(folded, dict.fromkeys(pages)) if f]
    if not seen:
        return Wrapper()
    wrapper = seen[0]
    for page in seen[1:]:
        wrapper = align(wrapper, page)
    size: Counter = Counter()
    titles = set()
    for node in wrapper:
        if node.text is None or len(seen) < 3:
            parent, _, element = node.path.rpartition("/")
            size[parent] += node.size
            if element.split(".")[0] == "h1":
                titles.add(parent)
    large = [p for p, n in size.items() if 10 * n >= max(size.values())]
    region = common_ancestor([*large, *titles])
    fixed = frozenset((n.path, n.text) for n in wrapper if n.text is not None and not n.optional) if len(seen) >= 3 else frozenset()
    return Wrapper(region, fixed)


def main_text(page: str | None, wrapper: Wrapper) -> str:
    """The article: an ``article`` or ``main`` element that holds most of the text, or else the wrapper's region less its fixed texts.

    An ``article`` element with little of the page's text is a card or a teaser.
    """
    found = blocks(page or "")
    own = [(p, t) for p, t in found if (p, t) not in wrapper.fixed]
    inside = [t for p, t in own if not wrapper.region or p == wrapper.region or p.startswith(f"{wrapper.region}/")]
    size = lambda texts: sum(map(len, texts))
    for name in ("article", "main"):
        within = {p for p in {p for p, _ in found} if any(part.split(".")[0] == name for part in p.split("/"))}
        held = [t for p, t in found if p in within]
        if held and 2 * size(held) >= size(t for _, t in own):
            return "\n\n".join(held)
    return "\n\n".join(inside or [t for _, t in own])


def host_wrappers(pages: DataFrame, url: str, page: str, per_host: int) -> DataFrame:
    """A wrapper for each host, from up to ``per_host`` of its pages, picked by a hash."""
    hosts = pages.select(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]+)", 1)).alias("host"), F.col(page).alias("html"), F.xxhash64(url).alias("at"))
    chosen = hosts.groupBy("host", F.pmod("at", F.lit(per_host)).alias("turn")).agg(F.min("at").alias("at"))
    picked = hosts.join(sized(chosen.select("host", "at"), F.length("host") + 8), ["host", "at"]).where("html is not null").dropDuplicates(["host", "at"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        w = infer(rows.sort_values("at").html.tolist())
        return pd.DataFrame({"host": rows.host[:1], "region": [w.region], "fixed": [[list(f) for f in sorted(w.fixed)]]})

    return picked.groupBy("host").applyInPandas(learn, "host string, region string, fixed array<array<string>>")


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", per_host: int = 6) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page; a null page is an empty one.

    Pages without a host share one wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]+)", 1))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("address"), F.col(page).cast("string").alias("html"), host.alias("host"))
    wrappers = host_wrappers(pages, url, page, per_host)
    rows = rows.join(sized(wrappers, F.length("host") + F.length("region") + F.length(F.to_json("fixed"))), "host", "left")

    def read(batches):
        for batch in batches:
            texts = [
                main_text(h, Wrapper(r or "", frozenset(map(tuple, f)) if f is not None else frozenset())) for h, r, f in zip(batch.html, batch.region, batch.fixed)
            ]
            yield pd.DataFrame({"id": batch.id, "address": batch.address, "text": texts, "n_chars": [len(t) for t in texts]})

    kinds = [pages.schema[c].dataType.simpleString() for c in (key, url)]
    out = rows.select("id", "address", "html", "region", "fixed").mapInPandas(read, f"id {kinds[0]}, address {kinds[1]}, text string, n_chars long")
    return out.withColumnsRenamed({"id": key, "address": url})
