"""Main text of web pages by line-block distribution.

A page is cut into lines at block-level tags and stripped of markup. Lines in a menu,
header, footer, form, advert or the like are left out. Each other line counts with the
length of its text, or with nothing if it is all links, and the lengths are summed over
a sliding window of lines. The text surges where the sums rise from nothing and dives
where they fall back; the article is what lies between, in the stretch with the most
text. Lists of links may part an article, so stretches of running text, be it a single short sentence, count as one. What a page marks as its article weighs more. If it outweighs all stretches of other
text, the marks are the surge and the dive; if not, as with a teaser, it is text like any other.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines in the sliding window.
WINDOW = 3
#: Characters that a line marked as article counts with, besides twice its own.
MARK_WEIGHT = 100
#: Characters of a line that is running text, not a heading or label, even if it is no sentence.
RUNNING_TEXT = 80
#: A tag's attributes. Only a quote after "=" opens a value, and only if another one closes it; a stray quote is ignored.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|button)\b" + ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>" + ATTRIBUTES + r")(?P<close>>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements inside a line; every other one starts a new line.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements without content, and those that an unclosed copy doesn't keep open.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
LOOSE = set("p li dt dd tr td th option b i em strong u a span font small".split())
BOILERPLATE = set("nav header footer aside form menu dialog head".split())
ARTICLE = set("article main".split())
#: Words in a class, id or role that mark a part of the page as something other than its article.
BOILERPLATE_NAMES = re.compile(
    r"ads?|advert(?:s|isement|ising)?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
    r"disqus|footer|gdpr|header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notices?|popup|promo(?:tion)?|related|replies|"
    r"respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget")
#: Words that may stand beside them in one name. Any other, as in "has-sidebar" or "no-comments", tells of something else.
PLACES = set("site page main top bottom left right upper lower global primary secondary sub mobile desktop sticky fixed post posts entry article "
             "user blog area section box block bar button buttons link links list item items icons inner outer content wrap wrapper "
             "container holder group row column form text title slot unit media network reader readers thread signup this articles stories posts x".split())
#: Words that turn a name's meaning round, and names of an article's own heading.
TURNED = set("no not non has with without hide before after".split())
HEADINGS = set("header masthead banner".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
SPACE = re.compile(r"\s+")
#: Numeric references longer than Python reads as a number; they stand for no character.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{4000,}+;?")


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space within a line becomes one space, and
    lines are joined by one space. A null or empty page, or one without an article, gives
    an empty text. Unclosed comments and scripts end with the page; a last tag that never closes is text.
    Repeated rows and rows without an id each give their own.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article(x.as_py() or "") for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def article(page: str) -> str:
    """The main text of one page."""
    kept = [x for x in lines(page) if not x.boilerplate]
    kept = _with_wrapped_article(kept)
    weight = np.array([2 * len(x.text) + MARK_WEIGHT if x.marked else 0 if x.links else len(x.text) for x in kept], np.int64)
    marked = np.array([x.marked for x in kept], bool)
    running = np.array([x.marked or not x.links and _running(x.text) for x in kept], bool)
    start, end = between_surge_and_dive(weight[~marked], running[~marked])
    if weight[marked].sum() > weight[~marked][start:end].sum():
        kept, weight, running = [x for x in kept if x.marked], weight[marked], running[marked]
    start, end = between_surge_and_dive(weight, running)
    return " ".join(x.text for x in kept[start:end])


def _running(text: str) -> bool:
    """Whether a line is running text: long, or a sentence of three words or more that is no copyright line."""
    sentence = text.rstrip("\"'”’»)]").endswith((".", "!", "?", "…")) and text.count(" ") > 1
    return len(text) >= RUNNING_TEXT or sentence and not text.lower().startswith(("©", "(c)", "copyright"))


def _with_wrapped_article(kept: list[Line]) -> list[Line]:
    """Leave out articles in wrappers named as boilerplate, but for one that holds most of the page's text."""
    sizes: dict[int, int] = {}
    for x in kept:
        sizes[x.wrapped] = sizes.get(x.wrapped, 0) + len(x.text)
    longest = max(sizes, key=lambda k: (k > 0) * sizes[k], default=0)
    return [x for x in kept if not x.wrapped or x.wrapped == longest and sizes[longest] > sizes.get(0, 0)]


def between_surge_and_dive(weight: np.ndarray, running: np.ndarray) -> tuple[int, int]:
    """First line of the heaviest stretch of windows that hold text, and the line after its last.

    Stretches with running text are joined first, with all that lies between them.
    """
    if not weight.any():
        return 0, 0
    sums = np.convolve(weight, np.ones(WINDOW, np.int64))  # of the windows that end at each line
    alive = np.concatenate([[False], sums > 0, [False]])
    surges, dives = np.flatnonzero(alive[1:] & ~alive[:-1]), np.flatnonzero(alive[:-1] & ~alive[1:])
    total = np.append(0, np.cumsum(weight))
    ends = np.minimum(dives - WINDOW + 1, len(weight))
    joined = np.flatnonzero(np.logical_or.reduceat(running, surges))
    if len(joined):
        ends[joined[0]] = ends[joined[-1]]
    best = int(np.argmax(total[ends] - total[surges]))
    return int(surges[best]), int(ends[best])


class Line(NamedTuple):
    text: str
    boilerplate: bool
    marked: bool  # within an element that marks the article
    wrapped: int  # number of the article, if that is in a wrapper named as boilerplate, or 0
    links: bool  # nothing but links


def lines(page: str) -> Iterator[Line]:
    """Lines with text, in page order."""
    open_tags: list[tuple[str, bool, bool, int, bool]] = []
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name
    parts: list[str] = []
    # Of the open elements: boilerplate, within an article, its number if wrapped, in a wrapper named as boilerplate.
    plain, in_link, at, wrapped, state = False, False, 0, 0, (False, False, 0, False)

    def line() -> Iterator[Line]:
        nonlocal plain
        text = SPACE.sub(" ", references.unescape(ENDLESS_REFERENCE.sub("\ufffd", "".join(parts)))).strip()
        if text:
            yield Line(text, state[0] or state[3] and not state[1], state[1], state[2], not plain)
        parts.clear()
        plain = False

    def read(text: str) -> None:
        nonlocal plain
        parts.append(text)
        plain = plain or not in_link and any(c.isalnum() for c in text)

    def close(held: int) -> None:
        """End an open element and all within it."""
        nonlocal state
        state = open_tags[held][1:]
        for inner, *_ in open_tags[held:]:
            places[inner].pop()
        del open_tags[held:]

    for token in TOKENS.finditer(page):
        if token.start() > at:
            read(page[at:token.start()])
        if token["close"] == "":
            at = token.start()
            break
        at = token.end()
        name, attributes = (token["name"] or "").lower(), token["attributes"]
        if name == "a":
            in_link = not token["end"]
        if not name or name == "img":
            continue
        held = places[name][-1] if places[name] else None
        named = not token["end"] and _named(attributes, state[1])
        if name in INLINE and held is None and not named:
            continue
        if token["end"]:
            yield from line()
            if held is not None:
                close(held)
            continue
        yield from line()
        if name in EMPTY or name in LOOSE and held is None and not named:
            continue
        if name in LOOSE and name not in INLINE and held is not None:  # the next such element ends the open one
            close(held)
        places[name].append(len(open_tags))
        open_tags.append((name, *state))
        # A header within the article is its heading; outside, it is the site's.
        by_name = named and name not in ("html", "body", *ARTICLE)
        own = name in BOILERPLATE and not (name == "header" and state[1]) or by_name and (state[1] or bool(HIDDEN.search(attributes)))
        if name in ARTICLE and state[3] and not state[1]:
            wrapped += 1
            state = (state[0], True, wrapped, True)
        state = (state[0] or own, state[1] or name in ARTICLE, state[2], state[3] or by_name)
    read(page[at:])
    yield from line()


def _named(attributes: str | None, in_article: bool) -> bool:
    """Whether a tag's class, id or role speaks of boilerplate, or the tag is hidden."""
    if not attributes or attributes.isspace():
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).split()
    return any(_boilerplate_name(x, in_article) for x in names) or bool(HIDDEN.search(attributes))


@lru_cache(maxsize=10_000)
def _boilerplate_name(name: str, in_article: bool) -> bool:
    """Within an article the first or last word of a name decides; a wrapper that may hold one needs a name of such words alone."""
    words = re.findall("[a-z]+", name.lower())
    parts = [w for w in words if BOILERPLATE_NAMES.fullmatch(w)]
    if in_article:
        return any(w in parts and w not in HEADINGS for w in (*words[:1], *words[-1:])) and words[0] not in TURNED
    return bool(parts) and all(w in PLACES or w in parts for w in words)
