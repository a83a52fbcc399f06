"""Main text of web pages by wrappers inferred for each host.

The pages of a host come from few templates. Their element trees are aligned one
after another into a union-free regular expression: elements that only some pages
have become optional, runs of alike elements one repeated element, and differing
texts a text slot. The finished wrapper tells which elements of the templates are marked as the
article and which texts several pages share; each page is then read by it.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)(?:>|[\"'][^>]*(?:>|\Z)|\Z)|<[/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text; others run on within it.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold text of an article.
ASIDES = set("head nav aside footer form button select option dialog menu object canvas audio video".split())
#: Parts of class, id and role names that mark what surrounds an article.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice notices popup promo promotion related replies reply share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = set("article articlebody main post entry story".split())
#: Elements that can hold a whole article, and the share of a page's text that one keeps if it does.
CONTAINERS = set("body center div section td".split())
MOST = 0.9
TEXT = "#text"
#: Elements within each other; deeper ones are read as part of the last, as browsers do.
MAX_DEPTH = 150
#: Tasks that share a host's pages, and that merge its wrappers before they meet in a last one.
SPREAD = 32

Node = list  # [label, children]; a text is [TEXT, text]
_CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def parse(page: str) -> Node:
    """The element tree of a page. Labels hold the element's name and its class, id and role; wrong nesting is mended."""
    root: Node = ["", []]
    open_nodes, at = [root], 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            open_nodes[-1][1].append([TEXT, html.unescape(page[at : found.start()])])
        at = found.end()
        if page[at - 1] != ">" and not found[1] and not page.startswith("<!--", found.start()):
            open_nodes[-1][1].append([TEXT, html.unescape(found[0])])  # a tag that never ends is text
            continue
        name = found[3]
        if not name:
            continue
        name = name.lower()
        if found[2]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                inner = open_nodes[depth][0].split(" ", 1)[0]
                if inner == name:
                    del open_nodes[depth:]
                    break
                if inner in BLOCKS and name not in BLOCKS:
                    break  # an inline end tag doesn't close a block
            continue
        for depth in range(len(open_nodes) - 1, 0, -1):
            inner = open_nodes[depth][0].split(" ", 1)[0]
            if name in _CLOSED_BY.get(inner, ()):
                del open_nodes[depth:]
                break
            if inner in BLOCKS or inner in ("td", "th"):
                break
        names = sorted({part for groups in _NAMED.findall(found[4]) for part in _PART.findall("".join(groups).lower())}) if found[4] else []
        node: Node = [" ".join([name, *names]), []]
        open_nodes[-1][1].append(node)
        if name not in VOID and not found[4].endswith("/") and len(open_nodes) < MAX_DEPTH:
            open_nodes.append(node)
    if at < len(page):
        open_nodes[-1][1].append([TEXT, html.unescape(page[at:])])
    return root


# A wrapper is {"l": label, "c": items, "o": optional, "r": repeated, "t": a text found on all pages or None for a slot,
# "p": the one page that has the text or None for several, "n": characters}.


def _page_number(page: Node) -> int:
    """A checksum of the page's text, the same for copies."""

    def texts(node: Node) -> Iterator[str]:
        if node[0] == TEXT:
            yield from node[1].split()
        else:
            for child in node[1]:
                yield from texts(child)

    return zlib.crc32(" ".join(texts(page)).encode("utf-8", "replace"))


def as_wrapper(node: Node, page: int) -> dict | None:
    """The expression that fits one page: its elements, runs of alike ones folded into a repeated one."""
    if node[0] == TEXT:
        text = " ".join(node[1].split())
        return {"l": TEXT, "t": text, "p": page, "n": len(text)} if text else None
    items: list[dict] = []
    for item in filter(None, (as_wrapper(n, page) for n in node[1])):
        if items and items[-1]["l"] == item["l"] and _alike(items[-1], item):
            items[-1] = merge(items[-1], item) | {"r": 1}
        else:
            items.append(item)
    return {"l": node[0], "c": items, "n": sum(i["n"] for i in items)}


def _alike(a: dict, b: dict) -> bool:
    """Whether neighbours of one label can be repeats of one element: their contents have a kind of item in common."""
    inner = [{i["l"] for i in item.get("c", [])} for item in (a, b)]
    return not all(inner) or not inner[0].isdisjoint(inner[1])


def merge(a: dict, b: dict) -> dict:
    """The narrowest expression in reach that fits what either of two alike ones fits."""
    merged = {"l": a["l"], "n": a["n"] + b["n"]}
    merged |= {mark: 1 for mark in ("o", "r") if a.get(mark) or b.get(mark)}
    if a["l"] == TEXT:
        return merged | {"t": a["t"] if a["t"] == b["t"] else None, "p": a["p"] if a["p"] == b["p"] else None}
    return merged | {"c": _align(a["c"], b["c"])}


def _align(a: list[dict], b: list[dict]) -> list[dict]:
    """Items of both sequences in order; those without a counterpart become optional."""
    items, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i]["l"] == b[j]["l"]:
            items.append(merge(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        # The nearest item that both sequences hold ends the mismatch.
        ahead = {item["l"]: k for k, item in reversed(list(enumerate(b[j:], j)))}
        near = min(((k - i + ahead[item["l"]] - j, k, ahead[item["l"]]) for k, item in enumerate(a[i:], i) if item["l"] in ahead), default=(0, len(a), len(b)))
        for item in a[i : near[1]] + b[j : near[2]]:
            twin = next((k for k, other in enumerate(items) if other["l"] == item["l"] and other.get("o")), None)
            if twin is None:
                items.append(item | {"o": 1})
            else:  # an element met before as an optional one may come again
                items[twin] = merge(items[twin], item) | {"r": 1}
        i, j = near[1], near[2]
    return items


def _is_aside(label: str) -> bool:
    name, *names = label.split(" ")
    return name in ASIDES or not ASIDE_NAMES.isdisjoint(names)


def _holds_article(root, parts: Callable[[object], tuple[str, list, int]]) -> set[int]:
    """Elements that are no asides whatever their names: those around the longest article or, without one, around the page's own text.

    ``parts`` gives an element's label and children, and how much own text a text holds.
    What other pages of the host share is nobody's own.
    """
    sizes: dict[int, int] = {}
    longest: tuple[int, list[int]] = (0, [])

    def weigh(node, above: list[int]) -> int:
        nonlocal longest
        label, children, size = parts(node)
        if label == TEXT:
            return size
        path = [*above, id(node)]
        sizes[id(node)] = size = sum(weigh(child, path) for child in children)
        name, *names = label.split(" ")
        if name in ("article", "main") and size > longest[0] and (ASIDE_NAMES.isdisjoint(names) or not ARTICLE_NAMES.isdisjoint(names)):
            longest = size, path
        return size

    total = weigh(root, [])
    return set(longest[1]) or {node for node, size in sizes.items() if size >= MOST * total > 0}


def _wrapper_parts(item: dict) -> tuple[str, list, int]:
    """Texts that differ between pages, or that only one page has, are the pages' own."""
    return item["l"], item.get("c", []), item["n"] if item.get("t") is None or item.get("p") is not None else 0


def article_labels(wrapper: dict) -> list[list[str]]:
    """Labels of the elements marked as the article, for each kind of mark that the host's pages have, the surest first."""

    kept = _holds_article(wrapper, _wrapper_parts)

    def seek(item: dict, wanted) -> Iterator[str]:
        if item["l"] == TEXT or (_is_aside(item["l"]) and id(item) not in kept):
            return
        if item["n"] and wanted(item["l"].split(" ")):
            yield item["l"]
        else:
            for child in item["c"]:
                yield from seek(child, wanted)

    kinds = (lambda l: l[0] == "article", lambda l: l[0] == "main" or "main" in l[1:], lambda l: l[0] in ("div", "section", "td") and not ARTICLE_NAMES.isdisjoint(l[1:]))
    return [found for wanted in kinds if (found := list(dict.fromkeys(seek(wrapper, wanted))))]


def constant_texts(wrapper: dict, everywhere: bool = False) -> list[str]:
    """Texts that are part of the template: alike wherever their place is filled, on two different pages or more.

    Those within asides count only if they are wanted from ``everywhere``.
    """
    kept = _holds_article(wrapper, _wrapper_parts)

    def seek(item: dict) -> Iterator[str]:
        if item["l"] == TEXT:
            if item["t"] and item["p"] is None and not item.get("o"):
                yield item["t"]
        elif everywhere or (not item.get("r") and (id(item) in kept or not _is_aside(item["l"]))):
            for child in item["c"]:
                yield from seek(child)

    return list(seek(wrapper))


def _main_element(page: Node, template: set[str], kept: set[int]) -> Node:
    """The innermost element that keeps most of the page's text and its headings, apart from asides and the template's own texts."""
    weights: dict[int, float] = {}

    def weigh(node: Node) -> float:
        label, content = node
        if label == TEXT:
            text = " ".join(content.split())
            weights[id(node)] = 0 if text in template else len(text)
        elif (_is_aside(label) and id(node) not in kept) or label.split(" ", 1)[0] == "header":
            weights[id(node)] = 0
        else:
            # A heading outweighs all other text, so that no choice leaves it out.
            weights[id(node)] = sum(map(weigh, content)) * (1e9 if label.split(" ", 1)[0] == "h1" else 1)
        return weights[id(node)]

    least, at, chosen = MOST * weigh(page), page, page
    while least and (inner := next((n for n in at[1] if n[0] != TEXT and weights.get(id(n), 0) >= least), None)):
        at = inner
        if at[0].split(" ", 1)[0] in CONTAINERS:
            chosen = at
    return chosen


def main_text(page: str | None, articles: list[list[str]], constants: list[str], shared: list[str]) -> str:
    """The blocks of the article joined by line feeds, white space within them as one space.

    The surest kind of mark under which the page has text tells the article. On a
    page without one it is the element that keeps most of the text, but for the
    template's own texts (``constants``). An element with most of what the host's
    pages don't have in common (``shared``) is never taken for an aside.
    """
    if not page:
        return ""

    def read(node: Node, labels: list[str], inside: bool, template: set[str], blocks: list[list[str]]) -> None:
        label, content = node
        if label == TEXT:
            if inside and (not template or " ".join(content.split()) not in template):
                blocks[-1].append(content)
            return
        name = label.split(" ", 1)[0]
        if (_is_aside(label) and id(node) not in kept) or (name == "header" and not (inside and labels)):
            return
        if name in ("br", "td", "th"):
            blocks[-1].append(" ")
        edge = name in BLOCKS
        if edge:
            blocks.append([])
        for child in content:
            read(child, labels, inside or label in labels, template, blocks)
        if edge:
            blocks.append([])

    def text_of(node: Node, labels: list[str], template: set[str]) -> str:
        blocks: list[list[str]] = [[]]
        read(node, labels, not labels, template, blocks)
        return "\n".join(text for text in (" ".join("".join(b).split()) for b in blocks) if text)

    tree, template, common = parse(page), set(constants), set(shared)

    def parts(node: Node) -> tuple[str, list, int]:
        text = " ".join(node[1].split()) if node[0] == TEXT else ""
        return node[0], node[1], 0 if text in common else len(text)

    kept = _holds_article(tree, parts)
    marked = next(filter(None, (text_of(tree, labels, set()) for labels in articles)), "")
    return marked or text_of(_main_element(tree, template, kept), [], template)


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``wrapper``) from all pages (``host``, ``html``); the wrapper is JSON.

    Tasks align their own pages first. What they found for a host is merged in
    two steps, so a host with a large share of all pages needs no single task.
    """

    def combine(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("html" if first else "wrapper")):
                if first:
                    tree = parse(text.as_py() or "")
                    wrapper = as_wrapper(tree, _page_number(tree))
                else:
                    wrapper = json.loads(text.as_py())
                found[host] = merge(found[host], wrapper) if host in found else wrapper
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], names=["host", "wrapper"])

    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(lambda batches: combine(batches, True), schema)
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD))], ["host"]):
        partial = partial.repartition(*keys).mapInArrow(lambda batches: combine(batches, False), schema)
    return partial


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` without their html and with ``text``, the main text of each whole page.

    Null and empty pages give an empty text. Pages without a host share one wrapper. Repeated rows are read alike; an
    input column named ``text`` is replaced.
    """
    carried = [c for c in pages.columns if c not in (page, "text")]
    rows = pages.select(F.struct(*carried).alias("row"), F.col(page).alias("html"), host_of(F.col(url)).alias("host"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [json.loads(w) for w in batch.column("wrapper").to_pylist()]
            parts = [pa.array(map(article_labels, wrappers), pa.list_(pa.list_(pa.string()))), *[pa.array([constant_texts(w, everywhere) for w in wrappers], pa.list_(pa.string())) for everywhere in (False, True)]]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *parts], names=["host", "articles", "constants", "shared"])

    rules = infer_wrappers(rows).mapInArrow(judge, "host string, articles array<array<string>>, constants array<string>, shared array<string>")
    # A host's pages are dealt to SPREAD tasks, each of which gets the host's rules.
    rules = rules.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(SPREAD)).cast("int"))
    joined = rows.join(rules, ["host", "part"], "left").select("row", "html", "articles", "constants", "shared")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = zip(*[batch.column(c).to_pylist() for c in ("articles", "constants", "shared")])
            texts = [main_text(page.as_py(), *[r or [] for r in found]) for page, found in zip(batch.column("html"), rules)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    result = joined.mapInArrow(read, joined.select("row").schema.add("text", "string"))
    return result.select("row.*", "text")
