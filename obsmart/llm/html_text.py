"""The main text of a web page, told from boilerplate by a minimum cut.

A page becomes a row of text blocks. A linear classifier on a block's markup,
links and sentences says what it would cost to call it text or boilerplate;
these costs are capacities to the two terminals of a graph. Blocks that follow
each other, or share a parent, are tied by edges, since text and boilerplate
come in runs. The minimum cut is the labelling of least total cost.

An element that looks like boilerplate (a sidebar, a form) is a node of its own,
with a price for keeping any text in it. Enough running text outweighs that, so
an article survives a wrapper with a misleading name.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from math import exp
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm.tokens import chunks

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # Attributes may have > in quotes; if the quotes don't add up, the tag ends at the first one.
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"[.!?…]['\")»”]?(?:\s|$)")

# Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and what closes them.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# What an element says about the text in it.
TAG_COST = {"article": 3.0, "main": 3.0, "p": 0.7, "blockquote": 0.5, "pre": 0.5, "h1": 0.5, "h2": 0.3, "h3": 0.3}
# Words in an element's class, id or role, likewise.
NAME_COST = dict.fromkeys(("article", "content", "post", "entry", "story", "main", "body"), 1.0)
# Price of keeping text in an element with such a tag or word: nearly always boilerplate, or often also around articles.
ALWAYS, OFTEN = 6.0, 0.5
# It rises with the running text elsewhere on the page: for the first kind three times as fast, for the second only if
# there is more text elsewhere than inside, and by so much at most.
MOST_FOR_OTHERS = 12.0
# What an article or main element takes off the price of the second kind; in the first kind, it counts as the second.
INNER_ARTICLE = 3.0
PRICE = dict.fromkeys(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter popup related reply replies respond sponsor sponsored subscribe".split(),
    ALWAYS,
) | dict.fromkeys("banner complementary header notice notices promo search share sharing sidebar social toolbar widget".split(), OFTEN)
TAG_PRICE = dict.fromkeys(("nav", "footer", "aside", "button", "menu", "dialog"), ALWAYS) | {"form": OFTEN}
# Names of a state, such as has-sidebar, and of an article's topics, such as tag-social, don't say what the element is.
_STATE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")
_TOPIC = re.compile(r"(?<!\S)(?:tag|category)-\S+")
# Ties between neighbours: next on the page, and children of one parent.
NEXT, SIBLINGS = 0.6, 1.0
# What speaks against a block of links only. In an article or main element, such blocks may well be its sources.
LINKS, LINKS_IN_ARTICLE = 3.0, 1.0
# More than any block is worth.
NEVER = 100.0


class _Block:
    __slots__ = ("parts", "links", "context", "wrapper", "parent")

    def __init__(self, context: float, wrapper: int, parent: int):
        self.parts: list[str] = []
        self.links = 0
        self.context = context
        self.wrapper = wrapper
        self.parent = parent


class Block(NamedTuple):
    text: str
    # What its own text says; above 0: rather main text.
    form: float
    # What the markup around it says.
    context: float
    # The boilerplate-like element around it, or -1.
    wrapper: int
    parent: int


class _Wrapper(NamedTuple):
    price: float
    # Whether something around it is nearly always boilerplate, and whether it is an article in a boilerplate-like element.
    always: bool
    article: bool


def _markup(tag: str, attributes: str, outer: float, inside_text: bool) -> tuple[float, str, float]:
    """What an element and its parents say about its text; if it looks like boilerplate, by which word, and the price."""
    own, word, price = TAG_COST.get(tag, 0.0), tag, TAG_PRICE.get(tag, 0.0)
    if tag == "header" and not inside_text:
        price = ALWAYS
    if attributes and tag not in ("body", "html"):
        for found in _NAMES.findall(attributes):
            names = _STATE.sub(" ", "".join(found).lower())
            words = _WORD.findall(_TOPIC.sub(" ", names) if tag == "article" else names)
            own += max((NAME_COST.get(w, 0.0) for w in words), default=0.0)
            for w in words:
                # An article's own header holds its title.
                if PRICE.get(w, 0.0) > price and not (w == "header" and inside_text and tag in ("header", "h1", "h2")):
                    word, price = w, PRICE[w]
    if price:
        # What is around it says nothing about what it holds.
        outer = 0.0
    return max(outer, own) if own >= 1 else outer + own / 4, word, price


def blocks(html: str) -> tuple[list[Block], list[float]]:
    """The page's text blocks in order, and the prices of the boilerplate-like elements."""
    # Open elements: tag, context, number, boilerplate-like element around.
    stack: list[tuple[str, float, int, int]] = [("", 0.0, 0, -1)]
    wrappers: list[_Wrapper] = []
    # Of what often wraps articles, all with one word count together: an article may be spread over several.
    alike: dict[tuple[int, str], int] = {}
    found: list[_Block] = []
    block: _Block | None = None
    numbers, anchors, at = 0, 0, 0

    def text(piece: str) -> None:
        nonlocal block
        if not piece:
            return
        if block is None:
            if piece.isspace():
                return
            holder = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
            block = _Block(stack[-1][1], stack[-1][3], stack[max(0, holder - 1)][2])
            found.append(block)
        piece = unescape(piece)
        block.parts.append(piece)
        if anchors:
            block.links += len(piece.strip())

    for token in _TOKEN.finditer(html):
        text(html[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            block = None
        if token[2]:
            if any(entry[0] == tag for entry in stack):
                while True:
                    closed = stack.pop()[0]
                    anchors -= closed == "a"
                    if closed == tag:
                        break
            continue
        if tag in VOID or token[4].endswith("/"):
            continue
        if tag not in INLINE:
            # A new block ends what may be left open before it.
            while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] == "p" or tag in (CLOSED_BY.get(stack[-1][0]) or ())):
                anchors -= stack.pop()[0] == "a"
        numbers += 1
        _, outer, _, wrapper = stack[-1]
        inside = any(entry[0] in ("article", "main") for entry in stack)
        context, word, price = _markup(tag, token[4], outer, inside)
        around = wrappers[wrapper] if wrapper >= 0 else _Wrapper(0.0, False, False)
        made = None
        if price:
            always = price == ALWAYS or (around.always and not around.article)
            made = _Wrapper(ALWAYS if always else OFTEN, always, False)
        elif wrapper >= 0 and tag in ("article", "main") and not around.article:
            made, word = _Wrapper(OFTEN if around.always else OFTEN - INNER_ARTICLE, around.always, True), "article"
        if made:
            wrapper = alike.setdefault((wrapper, str(numbers) if made.always else word), len(wrappers))
            if wrapper == len(wrappers):
                wrappers.append(made)
        stack.append((tag, context, numbers, wrapper))
        anchors += tag == "a"
    text(html[at:])

    out = []
    # What speaks for the text in each boilerplate-like element (last: outside of them), without and with the markup.
    running, marked = [0.0] * (len(wrappers) + 1), [0.0] * (len(wrappers) + 1)
    for b in found:
        whole = " ".join("".join(b.parts).split())
        if whole:
            linked = min(1.0, b.links / len(whole))
            form = min(len(whole), 400) / 200 + min(len(_SENTENCE.findall(whole)), 3) * 0.4 - 0.8
            form -= linked * (LINKS_IN_ARTICLE if b.context >= TAG_COST["article"] else LINKS)
            out.append(Block(whole, form, b.context, b.wrapper, b.parent))
            running[b.wrapper] += max(0.0, form)
            marked[b.wrapper] += max(0.0, form + b.context)
    total = marked[-1] + sum(m for w, m in zip(wrappers, marked) if not w.always)
    prices = []
    for w, own, with_markup in zip(wrappers, running, marked):
        elsewhere = total if w.always else total - with_markup
        if w.always and not w.article:
            prices.append(w.price + 3 * elsewhere)
        else:
            prices.append(w.price + (min(MOST_FOR_OTHERS, elsewhere) if elsewhere > own else 0.0))
    return out, prices


def minimum_cut(
    scores: list[float], edges: list[tuple[int, int, float]], one_way: list[tuple[int, int, float]] | None = None
) -> list[bool]:
    """True for the nodes on the side of the source, which feeds positive scores; negative ones drain into the sink.

    An edge costs its weight if it is cut; one in ``one_way`` only if its first
    node is on the side of the source.
    """
    left = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    for a, b, c in one_way or ():
        room[a][b] = room[a].get(b, 0.0) + c
        room[b].setdefault(a, 0.0)
        # Most flow has a single edge to go: no search for that.
        flow = max(0.0, min(left[a], -left[b], room[a][b]))
        left[a] -= flow
        left[b] += flow
        room[a][b] -= flow
        room[b][a] += flow
    tiny = 1e-9
    near = [list(r) for r in room]
    while True:
        # How far each node is from those that still have something to give.
        far = [0 if s > tiny else -1 for s in left]
        givers = [i for i, f in enumerate(far) if f == 0]
        queue, open_end = deque(givers), False
        while queue:
            a = queue.popleft()
            open_end = open_end or left[a] < -tiny
            for b, c in room[a].items():
                if c > tiny and far[b] < 0:
                    far[b] = far[a] + 1
                    queue.append(b)
        if not open_end:
            return [f >= 0 for f in far]
        # Send all that fits along shortest ways; an edge that led nowhere is not tried again.
        tried = [0] * len(left)
        for giver in givers:
            while left[giver] > tiny:
                path = [giver]
                while path and left[path[-1]] >= -tiny:
                    a = path[-1]
                    while tried[a] < len(near[a]) and not (far[near[a][tried[a]]] == far[a] + 1 and room[a][near[a][tried[a]]] > tiny):
                        tried[a] += 1
                    if tried[a] < len(near[a]):
                        path.append(near[a][tried[a]])
                    else:
                        path.pop()
                        if path:
                            tried[path[-1]] += 1
                if not path:
                    break
                steps = list(zip(path, path[1:]))
                flow = min(left[giver], -left[path[-1]], *(room[a][b] for a, b in steps))
                left[giver] -= flow
                left[path[-1]] += flow
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow


def main_text(html: str | None) -> str:
    """The page's main text, one block a line; empty if there is none."""
    found, prices = blocks(html or "")
    edges, one_way, scores, last = [], [], [], {}

    def tie(a: int, b: int, weight: float) -> None:
        # Markup that says different things about two blocks is a border between them.
        if found[a].wrapper == found[b].wrapper:
            edges.append((a, b, weight * exp(-abs(found[a].context - found[b].context))))

    for i, block in enumerate(found):
        if i:
            tie(i - 1, i, NEXT)
        if block.parent in last:
            tie(last[block.parent], i, SIBLINGS)
        last[block.parent] = i
        worth = block.form + block.context
        if block.wrapper >= 0:
            # No text without its wrapper. Towards its price, only running text counts; once it is paid, the markup inside does too.
            alone = min(worth, max(0.0, block.form))
            one_way.append((i, len(found) + block.wrapper, NEVER))
            one_way.append((len(found) + block.wrapper, i, worth - alone))
            worth = alone
        scores.append(worth)
    kept = minimum_cut(scores + [-price for price in prices], edges, one_way)
    return "\n".join(block.text for block, keep in zip(found, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; a null or empty page has an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (r for batch in batches for r in chunks(batch, "html")):
            texts = pa.array(map(main_text, rows.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), texts], names=["page_id", "url", "text"])

    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return whole.mapInArrow(read, "page_id long, url string, text string")
