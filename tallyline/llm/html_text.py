"""Main text of web pages, from the container that each host's pages agree on.

Pages of one host share a template. Every page looks for the smallest container that
holds its whole main text and names it by (a digest of) its generalised path of tags and classes.
The path with the most votes wins the host, and all its pages are extracted again
from the containers on that path. A page without such a container uses its own best.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from tallyline.llm.storage import stored

# Attributes up to the end of a tag. A quote opens a value only right after an equals sign.
_ATTRIBUTES = r"""((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?)*+)(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>])" + _ATTRIBUTES + r".*?(?:</\1\s*+>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*+)" + _ATTRIBUTES + r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>]++))""")

# A container with this share of the text around it holds all of the main text.
_WHOLE = 0.8

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can hold an article.
CONTAINERS = frozenset("article body div main section td".split())
# Elements that never belong to the main text.
FURNITURE = frozenset("nav header footer aside form menu dialog button select fieldset head".split())
# Elements whose class, id or role can mark them as furniture. Headings, paragraphs and words within a line are text.
BOXES = frozenset("div section ul ol dl table aside".split())
# Words in class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert adverts advertisement sponsored promo"
    " banner cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing social related"
    " breadcrumb breadcrumbs comment comments disqus replies reply form search login".split()
)
# Those of them that mark what readers write, which can be longer than the article.
TALK_WORDS = frozenset("comment comments disqus replies reply".split())
# Words that say nothing about what a box holds.
PLAIN_WORDS = frozenset(
    "area articles bar bottom box block buttons container content fixed icons inner items left links list main mobile outer"
    " page panel posts primary right secondary section site sticky stories thread top widget widgets wrap wrapper".split()
)
# Elements with which a reader does something.
CONTROLS = frozenset("button input select textarea".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass(eq=False)
class _Element:
    """An open or closed element; ``up`` is the container around it and ``mark`` the marked element it lies in."""

    tag: str
    path: str
    skipped: bool
    up: _Element | None = None
    mark: int = 0
    start: int = 0
    end: int = 0
    score: float = 0.0
    whole: float = 0.0
    first: int | None = None
    titled: bool = False


@dataclass
class _Mark:
    """An element that looks like furniture, until the whole page shows whether it holds the main text.

    One that is ``unsure`` has a name that can mean something else, such as ``related-work``.
    """

    up: int
    start: int
    talk: bool
    unsure: bool = False
    kept: bool = False
    titled: bool = False
    controls: bool = False
    length: int = 0
    own: float = 0.0
    whole: float = 0.0

    @property
    def plain_text(self) -> bool:
        """Whether it holds mostly text outside links, and nothing to click or fill in."""
        return not self.controls and 5 * self.own > self.length


@dataclass
class Page:
    """Blocks of text of a page and the containers they lie in, in the order in which they open."""

    blocks: list[str] = field(default_factory=list)
    containers: list[_Element] = field(default_factory=list)

    @cached_property
    def best(self) -> str | None:
        """Path of the smallest container that holds the whole main text; None without text outside links."""
        for e in self.containers:
            e.whole = e.score
        largest: dict[int, _Element] = {}
        for e in reversed(self.containers):
            if e.up:
                e.up.whole += e.whole
                if id(e.up) not in largest or e.whole >= largest[id(e.up)].whole:
                    largest[id(e.up)] = e
        sums: Counter[str] = Counter()
        below: dict[str, dict[str, None]] = {}
        leads: set[str] = set()
        tags: dict[str, str] = {}
        for e in self.containers:
            sums[e.path] += e.whole
            tags[e.path] = e.tag
            if e.up:
                below.setdefault(e.up.path, {})[e.path] = None
            inner = largest.get(id(e))
            # A title or lead stands in front of the rest; on the page itself, only a title counts.
            if inner and e.first is not None and e.first < inner.start and (e.titled or e.tag not in ("", "body")):
                leads.add(e.path)
        if sums[""] <= 0:
            return None
        here = ""
        for tag in ("article", "main"):
            most = max((p for p in sums if tags[p] == tag), key=sums.__getitem__, default="")
            if most and 2 * sums[most] > sums[""]:
                here = most
                break
        while tags[here] != "article" and here not in leads and here in below:
            inside = max(below[here], key=sums.__getitem__)
            if sums[inside] < _WHOLE * sums[here]:
                break
            here = inside
        return here

    def text(self, path: str | None) -> str:
        """The blocks within the containers on ``path``, or on the page's own best path if it has none."""
        spans = sorted((e.start, -e.end) for e in self.containers if e.path == path and e.end > e.start)
        if not spans and path != self.best:
            return self.text(self.best)
        out, end = [], 0
        for a, b in spans:
            out += self.blocks[max(a, end):-b]
            end = max(end, -b)
        return " ".join(out)


def _names(attributes: str) -> str:
    """Values of class, id and role."""
    found = _ATTRIBUTE.finditer(attributes) if "=" in attributes else ()
    return " ".join([m[2] or m[3] or m[4] or "" for m in found if m[1].lower() in ("class", "id", "role")])[:1000].lower()


@lru_cache(maxsize=10_000)
def _meaning(names: str) -> tuple[str, bool, bool, bool]:
    """Generalised names (digits as ``#``), whether they mark furniture, whether for sure, and whether readers' comments."""
    split = {n: {word for word in re.split(r"[^a-z]+", n) if word} for n in names.split()}
    marked = [words for words in split.values() if words & FURNITURE_WORDS]
    sure = any(words <= FURNITURE_WORDS | PLAIN_WORDS for words in marked)
    return "".join("." + re.sub(r"\d+", "#", n) for n in sorted(split)), bool(marked), sure, any(w & TALK_WORDS for w in marked)


def _keep_wrappers(marks: list[_Mark], containers: list[_Element], scores: list[float]) -> None:
    """Decide which marked elements are wrappers of the main text, and so no furniture.

    One that holds a ``main`` element or the page's largest article is kept, as is
    one with most of the page's text, or one of plain text whose name can mean something
    else. Comments and teasers beside the article are not.
    """
    for m in reversed(marks[1:]):
        m.whole += m.own
        marks[m.up].whole += m.whole
        marks[m.up].titled |= m.titled
    marks[0].kept, clear, total = True, marks[0].own, sum(m.own for m in marks)
    upto = [0.0, *accumulate(scores)]
    size = lambda e: upto[e.end] - upto[e.start]

    in_talk = [False]
    for m in marks[1:]:
        in_talk.append(in_talk[m.up] or (m.talk and not m.titled))

    # An article that is smaller than the text outside all marked elements is a teaser.
    articles = [
        e for e in containers if e.tag == "article" and (not e.mark or (size(e) >= clear and not in_talk[e.mark]))
    ]
    core = [e for e in containers if e.tag == "main" and size(e) > 0]
    if largest := max(articles, key=size, default=None):
        core += [largest] if size(largest) > 0 else []
    for e in core:
        k = e.mark
        while not marks[k].kept:
            marks[k].kept = True
            clear += marks[k].own
            k = marks[k].up
    for m in marks[1:]:
        beside = core and not any(e.start <= m.start < e.end for e in core)
        if m.kept or not marks[m.up].kept or beside or (m.talk and not m.titled and not m.unsure):
            continue
        if (m.unsure and m.plain_text) or (2 * m.whole > total and m.whole > 2 * clear):
            m.kept = True
            clear += m.own


def parse_page(html: str | None) -> Page:
    """Read a page, well-formed or not, leaving furniture out."""
    root = _Element("", "", False)
    stack, holders, containers, marks = [root], [root], [root], [_Mark(0, 0, False)]
    pending: list[tuple[int, str]] = []
    raw: list[tuple[_Element, bool, int, list[tuple[int, str]]]] = []
    scores: list[float] = []
    html = html or ""
    linked, unclosed = 0, Counter()

    def flush() -> None:
        nonlocal linked
        if any(text.strip() for _, text in pending):
            titled = stack[-1].tag == "h1"
            raw.append((holders[-1], titled, linked, pending.copy()))
            left, score = 2 * linked, 0
            for mark, text in pending:
                used = min(left, len(text))
                left -= used
                marks[mark].own += len(text) - used
                marks[mark].length += len(text)
                marks[mark].titled |= titled
                score += len(text) - used
            scores.append(score)
        pending.clear()
        linked = 0

    def close(depth: int) -> None:
        flush()
        while len(stack) > depth:
            e = stack.pop()
            unclosed[e.tag] -= 1
            if e is holders[-1]:
                holders.pop().end = len(raw)

    at, link = 0, False
    for m in _TOKEN.finditer(html):
        if m.start() > at and not stack[-1].skipped:
            pending.append((stack[-1].mark, html[at:m.start()]))
            if link:
                linked += m.start() - at
        at = m.end()
        tag = (m[4] or "").lower()
        if tag in CONTROLS or (m[1] or "").lower() in CONTROLS:
            marks[stack[-1].mark].controls = True
        if not tag:
            continue
        if tag == "a":
            link = not m[3]
        if tag == "br" and not stack[-1].skipped:
            pending.append((stack[-1].mark, " "))
        if m[3]:
            if unclosed[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            elif tag in BLOCKS:
                flush()
            continue
        if tag in BLOCKS:
            flush()
            if stack[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                close(len(stack) - 1)
        if tag in _VOID or not (tag in BLOCKS or tag in FURNITURE):
            continue
        names, marked, sure, talk = _meaning(_names(m[5]))
        above, up = stack[-1], holders[-1]
        title = tag == "header" and unclosed["article"] > 0  # the head of an article belongs to it
        skipped, mark = above.skipped or (tag in FURNITURE and tag != "form" and not title), above.mark
        if not skipped and (tag == "form" or (marked and tag in BOXES)):
            marks.append(_Mark(mark, len(raw), talk, unsure=tag != "form" and not sure))
            mark = len(marks) - 1
        # A digest stands for the path, which would be very long where tags are never closed.
        path = xxh3_64_hexdigest(f"{above.path}/{tag}{names}") if tag in CONTAINERS else above.path
        stack.append(_Element(tag, path, skipped, up, mark, len(raw)))
        unclosed[tag] += 1
        if tag in CONTAINERS and not skipped:
            holders.append(stack[-1])
            containers.append(stack[-1])
    if not stack[-1].skipped:
        pending.append((stack[-1].mark, html[at:]))
    close(1)
    flush()
    root.end = len(raw)

    if len(marks) > 1:
        _keep_wrappers(marks, containers, scores)
    marks[0].kept = True
    page, places = Page(), [0]
    for holder, titled, links, pieces in raw:
        text = " ".join(unescape("".join([text for mark, text in pieces if marks[mark].kept])).split())
        if text:
            if (score := max(0, len(text) - 2 * links)) > 0:
                holder.score += score
                holder.first = len(page.blocks) if holder.first is None else holder.first
                holder.titled |= titled
            page.blocks.append(text)
        places.append(len(page.blocks))
    for e in containers:
        if marks[e.mark].kept:
            e.start, e.end = places[e.start], places[e.end]
            page.containers.append(e)
    return page


def host(url: Column) -> Column:
    """Lower-cased host of a URL; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path (``path``) of every ``host``: most pages, then the first in order."""

    @F.pandas_udf("string")
    def best(html: pd.Series) -> pd.Series:
        return html.map(lambda h: parse_page(h).best, na_action=None)

    votes = pages.select(host(F.col("url")).alias("host"), best("html").alias("path")).where("path is not null")
    return votes.groupBy("host", "path").count().groupBy("host").agg(
        F.min_by("path", F.struct(-F.col("count"), "path")).alias("path")
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text``.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by one space. A null or empty page, or one
    without main text, gives an empty text. A column named ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([parse_page(h).text(p) for h, p in zip(html, path, strict=True)], dtype=object)

    # A written table has a known size: Spark sends it to the pages if it is small, and otherwise splits large hosts.
    paths = stored(host_paths(pages), "host-paths").toDF("__host", "__path")
    joined = pages.join(paths, host(F.col("url")) == F.col("__host"), "left")
    return joined.withColumn("text", extracted("html", "__path")).drop("__host", "__path")
