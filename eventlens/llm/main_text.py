"""The main text of a web page by a minimum cut.

A page becomes text blocks. What a block's containers, length, links and punctuation say about it is a
cost for calling it content or boilerplate; neighbours on the page and in the document tree pay for
being told apart. The cheapest labelling of all blocks at once is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import map_texts, text_or_empty

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea button datalist".split())
#: Their content is not markup.
RAW = frozenset("script style title textarea iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset("""html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: A new one of these ends an open one of the same set.
CLOSES = {**{t: {"p"} for t in BLOCK}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
#: Containers end the search for an open element to close.
FENCE = frozenset("article aside body div section table ul ol dl main nav form footer header blockquote".split())
#: Elements, roles, and words of class names and ids that mark boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog search".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement advertising adverts adsense alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright dialog discussion disqus donate footer form gdpr header legal login masthead
menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popular popup privacy promo
promoted promotion recommended register related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
subscribe subscription tags toc toolbar topbar trending warning widget""".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
#: Words for what readers wrote.
REMARK_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
#: A form, or what is named for comments, holds a page and not a part of it from this share of the text on.
WHOLE_PAGE = 0.8
#: Elements nest no deeper; further ones are siblings.
DEEPEST = 512

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)""", re.S)
#: A tag that the page breaks off in.
_BROKEN = re.compile("<[a-zA-Z/!?]")
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Costs, in tenths: what marked containers weigh, and what telling neighbours apart costs.
BOILERPLATE_COST, ARTICLE_COST, BESIDE, SIBLING = 150, 45, 5, 5
#: What words of class names and ids weigh on pages with an article apart from them, and on others. They also
#: stand on wrappers of whole pages, so sentences and their neighbours can outweigh them.
NAMED_COST, NAMED_ALONE_COST = 45, 15


@dataclass
class Element:
    tag: str
    number: int
    unseen: bool
    boilerplate: bool
    named: bool
    article: bool
    link: bool
    #: The number of the innermost form, or element named for comments, that no article in it lifts.
    apart: int = 0
    remarks: bool = False


@dataclass
class Block:
    element: Element
    parent: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _element(tag: str, attributes: str, parent: Element, number: int, wrappers: set[int]) -> Element:
    """Of names that mark boilerplate and elements that mark an article, the innermost counts.

    An article among comments is one, unless the page had none before: then what is named for comments wraps
    the page, and goes to ``wrappers``, which also has 0 once there was an article.
    """
    names: set[str] = set()
    role = False
    if attributes:
        for kind, *value in _NAMED.findall(attributes):
            words = {w.lower() for w in _WORD.findall("".join(value))}
            role = role or kind.lower() == "role" and bool(words & BOILERPLATE_WORDS)
            names |= words
    page, article = tag in ("html", "body"), tag in ("article", "main")
    content = bool(names & CONTENT_WORDS)
    remarks = not page and bool(names & REMARK_WORDS)
    marked = not page and bool(names & BOILERPLATE_WORDS) and (not content or remarks)
    if article and not remarks:
        if parent.remarks and parent.apart not in wrappers and 0 in wrappers:
            article = False
        else:
            wrappers |= {0, parent.apart}
    apart, remarks = (number, remarks) if remarks or tag == "form" else (0, False) if article else (parent.apart, parent.remarks)
    return Element(tag, number, parent.unseen or tag in UNSEEN or bool(attributes) and bool(_HIDDEN.search(attributes)),
                   parent.boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not parent.article or marked and role,
                   marked or parent.named and not article,
                   not marked and (parent.article or article or content and not page and not remarks), parent.link or tag == "a", apart, remarks)


def blocks(page: str) -> list[Block]:
    """The visible blocks of text in page order."""
    root = Element("", 0, False, False, False, False, False)
    stack, made, number, at, wrappers = [root], [], 0, 0, set()
    last = page.rfind(">") + 1
    block = Block(root, 0)

    def end_block() -> None:
        nonlocal block
        if block.parts:
            made.append(block)
        k = next(k for k in range(len(stack) - 1, -1, -1) if stack[k].tag in BLOCK or not k)
        block = Block(stack[k], stack[max(0, k - 1)].number)

    def add(text: str) -> None:
        if text and not stack[-1].unseen:
            if stack[-1].link:
                block.linked += len(text)
            block.parts.append(text)

    while found := _MARKUP.search(page, at, last):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            if found[0][:4] == "<!--" and found[0][-3:] != "-->":
                at = len(page)
            continue
        if found[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if k:
                del stack[k:]
                if tag in BLOCK:
                    end_block()
            continue
        if tag in CLOSES:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in CLOSES[tag]:
                    del stack[k:]
                elif stack[k].tag in FENCE:
                    break
        if tag in VOID:
            add(" ")
        else:
            number += 1
            del stack[DEEPEST:]
            stack.append(_element(tag, found[3], stack[-1], number, wrappers))
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = close.end() if close else len(page)
                stack.pop()
        if tag in BLOCK:
            end_block()
    broken = _BROKEN.search(page, max(at, last))
    add(page[at:broken.start() if broken else len(page)])
    end_block()
    return [b for b in made if b.text()]


def lean(block: Block, text: str, named_cost: int = NAMED_COST) -> int:
    """How far a block leans to content (above 0) or boilerplate (below), from itself and its containers."""
    words, tag = text.count(" ") + 1, block.element.tag
    own = min(words, 25) - 6 + 5 * (text[-1] in ".!?:;\"'”»") + 8 * (tag == "p") + 6 * (tag[:1] == "h" and tag[1:].isdigit())
    own -= 25 * block.linked // max(1, sum(map(len, block.parts)))
    return own + ARTICLE_COST * block.element.article - named_cost * block.element.named - BOILERPLATE_COST * block.element.boilerplate


def content_side(leans: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The source side of a minimum cut: nodes leaning to content hang on the source, others on the sink.

    Flow goes along shortest paths, found for all sources at once (Dinic's algorithm).
    """
    n = len(leans)
    source, sink = n, n + 1
    to, room, out = [], [], [[] for _ in range(n + 2)]

    def link(a: int, b: int, there: int, back: int) -> None:
        for x, y, most in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(most)

    for k, value in enumerate(leans):
        link(source, k, value, 0) if value > 0 else link(k, sink, -value, 0)
    for a, b, cost in edges:
        link(a, b, cost, cost)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, [source]
        for a in queue:
            for e in out[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[k] >= 0 for k in range(n)]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, a = [], source
            elif tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def mark_parts(found: list[Block], texts: list[str]) -> None:
    """Forms and comments are boilerplate, unless they hold nearly all text that isn't boilerplate already."""
    held: dict[int, int] = {}
    for block, text in zip(found, texts):
        if not block.element.boilerplate:
            held[block.element.apart] = held.get(block.element.apart, 0) + len(text)
    parts = {k for k, size in held.items() if k and size < WHOLE_PAGE * sum(held.values())}
    for block in found:
        block.element.boilerplate |= block.element.apart in parts


def main_text(page: str) -> str:
    """The blocks labelled content, one a line."""
    found = blocks(page)
    texts = [b.text() for b in found]
    mark_parts(found, texts)
    edges, last = [], {}
    for k, block in enumerate(found):
        if k:
            edges.append((k - 1, k, BESIDE))
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLING))
        last[block.parent] = k
    apart = any(b.element.article and not b.element.named and not b.element.boilerplate for b in found)
    keep = content_side([lean(b, t, NAMED_COST if apart else NAMED_ALONE_COST) for b, t in zip(found, texts)], edges)
    return "\n".join(t for t, kept in zip(texts, keep) if kept)


def extract(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns with ``text`` and ``n_chars`` for every page, from its whole source.

    NULL, empty and text-free pages have an empty text. Repeated rows get the same text; other columns
    are ignored whatever their names.
    """
    def step():
        def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = [main_text(page) for page in part.column(len(keep)).to_pylist()]
            return pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                              names=[*keep, "text", "n_chars"])
        return on_slice

    kinds = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return map_texts(pages.select(*(F.col(f"`{c}`") for c in keep), text_or_empty(html_column).alias("_source")),
                     f"{kinds}text string, n_chars long", step, "_source")
