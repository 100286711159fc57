"""Main text of web pages by two-pass classification of their text blocks.

First pass: each block is judged by the share of its text inside links, its
length and its density of stop words. Long blocks full of stop words are prose,
blocks made of links are menus, and the rest is undecided. Second pass:
undecided blocks take the label of their nearest decided neighbours in the same
area of the page, so a short paragraph between two good ones stays and a lone
caption among menus goes. On a page in a language without known stop words,
where nothing was found to be prose, length and links decide alone.

Elements and names support these rules where text can't tell: a reader's comment
or a notice is prose too, and goes because it stands in page furniture. Layouts
are also named after what stands beside the text. So no name counts that is on
or around the page's main article, the ``article`` or ``main`` element with the
most text of its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.llm.quality_votes import STOP_WORDS

MAX_LINK_DENSITY = 0.33
MIN_STOP_DENSITY = 0.2
# Characters from which a block can be judged by its stop words.
MIN_JUDGED_CHARS = 70

# Elements whose content is never text, that hold page furniture, and that hold the article.
_SILENT = frozenset("script style head template noscript svg math iframe object canvas audio video select textarea button".split())
_FURNITURE = frozenset("nav footer aside form dialog menu".split())
_ARTICLE = frozenset("article main".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that an equal sibling closes when their end tag is missing.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Words in class, id or role attributes that mark page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer discussion footer masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Parts that may stand before and after such words in one name, as in site-footer and comment-list. Any other part
# makes it the name of something else, as in with-sidebar, has-comments and content-sidebar-wrap.
_BEFORE = frozenset("article bottom entry global main page post primary secondary site top".split())
_AFTER = frozenset(
    "area bar block box button buttons container form inner item items link links list message overlay posts section slot "
    "text title unit wrap wrapper".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_STOPS = frozenset(STOP_WORDS)


@dataclass
class Block:
    """Text between two block-level tags. ``area``: True in an article, False in furniture, else None."""

    area: bool | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass
class _Story:
    """An ``article`` or ``main`` element: where the furniture names on and around it stand, and its own text's length."""

    named: tuple[int, ...]
    chars: int = 0


class _Open(NamedTuple):
    """An open element. ``named`` has the places of furniture names on and around it; None inside furniture elements."""

    tag: str = ""
    area: bool | None = None
    silent: bool = False
    link: bool = False
    named: tuple[int, ...] | None = ()
    story: _Story | None = None


@lru_cache(maxsize=10_000)
def _names_furniture(name: str) -> bool:
    parts = [p for p in re.split(r"[^a-z0-9]+", name) if p]
    while parts and parts[0] in _BEFORE:
        del parts[0]
    while parts and parts[-1] in _AFTER:
        del parts[-1]
    return bool(parts) and _FURNITURE_NAMES.issuperset(parts)


def _has_furniture_name(attributes: str) -> bool:
    return any(_names_furniture(n) for m in _NAMES.finditer(attributes) for n in next(filter(None, m.groups()), "").lower().split())


def _area(tag: str, named: bool, around: bool | None) -> bool | None:
    if around is False or tag in _FURNITURE or named:
        return False
    if tag == "header" and around is None:
        return False
    return True if tag in _ARTICLE else around


def _walk(page: str, ignored: frozenset[int]) -> tuple[list[Block], list[_Story]]:
    """Text blocks and stories in page order; furniture names of the elements that start at ``ignored`` don't count."""
    blocks, now, at = [], Block(None), 0
    stories: list[_Story] = []
    open_ = [_Open()]
    counts: Counter[str] = Counter()

    def say(raw: str) -> None:
        top = open_[-1]
        if raw and not top.silent:
            text = html.unescape(raw)
            now.parts.append(text)
            if top.link:
                now.linked += len(text.strip())
            elif top.story:
                top.story.chars += len(text.strip())

    def turn(area: bool | None) -> None:
        nonlocal now
        if now.text:
            blocks.append(now)
        now = Block(area)

    def opened(tag: str, attributes: str, start: int) -> _Open:
        top = open_[-1]
        has_name = tag not in ("html", "body") and start not in ignored and _has_furniture_name(attributes)
        named, story = top.named, None if has_name else top.story
        if tag in _FURNITURE or tag == "header" and not top.story:
            named = story = None
        elif named is not None:
            named = (*named, start) if has_name else named
            if tag in _ARTICLE:
                story = _Story(named)
                stories.append(story)
        return _Open(tag, _area(tag, has_name, top.area), top.silent or tag in _SILENT, top.link or tag == "a", named, story)

    for token in _TOKEN.finditer(page):
        say(page[at : token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _VOID:
            if tag in _INLINE:
                now.parts.append(" " if tag == "br" else "")
            else:
                turn(open_[-1].area)
            continue
        before = open_[-1].area
        if token["end"]:
            # Closing the nearest such element closes all that were left open inside it.
            while counts[tag]:
                closed = open_.pop().tag
                counts[closed] -= 1
                if closed == tag:
                    break
        else:
            if tag in _SELF_CLOSING and counts[tag]:
                depth = len(open_) - 1
                while open_[depth].tag in _INLINE:
                    depth -= 1
                if open_[depth].tag == tag:
                    counts.subtract(o.tag for o in open_[depth:])
                    del open_[depth:]
            open_.append(opened(tag, token["attributes"], token.start()))
            counts[tag] += 1
        if tag not in _INLINE or open_[-1].area != before:
            turn(open_[-1].area)
    say(page[at:])
    turn(None)
    return blocks, stories


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in page order."""
    blocks, stories = _walk(page, frozenset())
    named = max(stories, key=lambda s: s.chars).named if stories else ()
    return _walk(page, frozenset(named))[0] if named else blocks


def judge_alone(block: Block) -> bool | None:
    """True for prose, False for links and for prose in page furniture, None if the block doesn't say."""
    text = block.text
    if block.linked > MAX_LINK_DENSITY * len(text):
        # An article may cite a source in a line of its own.
        return None if block.area else False
    if len(text) < MIN_JUDGED_CHARS:
        return None
    words = text.lower().split()
    return block.area is not False if sum(w in _STOPS for w in words) >= MIN_STOP_DENSITY * len(words) else None


def _nearest(labels: list[bool | None]) -> list[bool | None]:
    """Each label, or that of the nearest decided neighbour; equally near ones that disagree give False."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    out, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None and decided:
            sides = decided[max(after - 1, 0) : after + 1]
            label = min((abs(j - i), labels[j]) for j in sides)[1]
        out.append(label)
    return out


def classify(blocks: list[Block]) -> list[bool]:
    """Whether each block is part of the article."""
    labels = [judge_alone(b) for b in blocks]
    if True not in labels:
        labels = [len(b.text) >= MIN_JUDGED_CHARS or None if n is None and b.area is not False else n for b, n in zip(blocks, labels)]
    for area in (True, False, None):
        # An undecided block without any decided one in its area is what the area says.
        inside = [i for i, b in enumerate(blocks) if b.area is area]
        for i, label in zip(inside, _nearest([labels[i] for i in inside])):
            labels[i] = area if label is None else label
    return [bool(label) for label in labels]


def main_text(page: str | None) -> str:
    """Article text of an HTML page, one line per block; empty for a null page or one without an article."""
    blocks = text_blocks(page or "")
    return "\n".join(b.text for b, kept in zip(blocks, classify(blocks)) if kept)


@F.pandas_udf(StringType())
def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(main_text, na_action=None)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page row.

    Character references are decoded and white space inside a block becomes
    one blank. Null or empty html gives an empty text; null ids and urls stay
    null; repeated rows are each extracted; extra columns are ignored.
    """
    return pages.select("page_id", "url", _main_texts(F.coalesce(F.col("html"), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
