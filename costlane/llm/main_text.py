"""Take the main text out of web pages with two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides the clear
cases from link density, length and the share of stop words, and from containers
that are named for what they hold, such as a menu. The second pass gives each
undecided, mostly short block the label of its nearest decided neighbour. Long blocks in
languages without stop words here are told by the sentences they hold, and on a page that
has neither, length and link density decide alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

LONG_WORDS = 12
MAX_LINK_SHARE = 0.4
MIN_STOP_SHARE = 0.08

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it was on with as be by at from are this or an not have had but they you which
der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an werden aus er hat dass
le la les de des du et un une est que en dans qui pour au par sur pas plus ne ce se il elle avec sont
el los las y que en un una es por con para del se no su al lo como más pero sus este
""".split())

_FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog button select textarea noscript figcaption".split())
_SILENT_TAGS = frozenset("script style template svg iframe object head title".split())
_BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead tr ul""".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN_TAGS = frozenset(("article", "main"))
# Tags that the next one of the same kind ends when their end tag is missing.
_SELF_CLOSING = {"p": frozenset(("p",)), "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")),
                 "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)), "td": frozenset(("td", "th")),
                 "th": frozenset(("td", "th")), "option": frozenset(("option",))}
# Names in class, id and role of what isn't part of the main text. A name counts as a whole:
# one such word, alone or with others that only say where or in what form it is.
_FURNITURE_WORD = (
    r"(?:ads?|advert|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|menu|nav(?:bar|igation)?"
    r"|breadcrumbs?|sidebar|side|aside|header|masthead|footer|cookies?|consent|gdpr|notice|alert|popup|modal|overlay"
    r"|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login"
    r"|search|widget|toolbar|pagination|pager|copyright|legal|complementary|contentinfo)")
_PLACE_WORD = (
    r"(?:site|page|post|posts|entry|article|articles|main|global|top|bottom|left|right|primary|secondary|mobile|wrapper"
    r"|wrap|container|inner|area|section|box|bar|block|list|links?|items?|form|buttons?|icons?|\d+)")
_FURNITURE_NAME = re.compile(
    # The header of a page, post or article holds its headline.
    rf"(?!(?:page|post|entry|article)[_-]+header)(?:{_PLACE_WORD}[_-]+)*{_FURNITURE_WORD}"
    rf"(?:[_-]+(?:{_FURNITURE_WORD}|{_PLACE_WORD}))*", re.I)
# Names of what readers wrote, which can be longer than the main text.
_REPLIES_NAME = re.compile(r"(?:.*[_-])?(?:comments?|disqus|replies|respond)(?:[_-].*)?", re.I)
_UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]")
# The end of a sentence, also in scripts that write no space after it.
_SENTENCE_END = re.compile(r"""[.!?…؟۔।։።][\"'”’»)\]]*(?:\s|$)|[。！？｡]""")
_ITEM_TAGS = frozenset("li dt dd td th option".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Named:
    """A container that is named for something other than main text, and the one around it."""

    outer: Named | None
    replies: bool  # this one or one around it holds what readers wrote
    size: int = 0
    counts: bool = True


@dataclass
class Block:
    """A run of text between block-level tags."""

    section: int
    main: bool
    furniture: bool
    named: Named | None = None
    item: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Page(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool, int, Named | None]] = []
        self.named: list[Named] = []
        self.items = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.sections = self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self.block = None
            elif self.block:
                self.block.parts.append(" ")
            return
        if tag in _BLOCK_TAGS:
            self.block = None
        ends = _SELF_CLOSING.get(tag)
        if ends:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self._close(i)
                    break
                if self.open[i][0] in _BLOCK_TAGS:
                    break
        silent, furniture, main, section, container = self.open[-1][1:] if self.open else (False, False, False, 0, None)
        named = dict(attrs)
        names = " ".join(named.get(key) or "" for key in ("class", "id", "role")).split()
        if tag in _BLOCK_TAGS and tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            self.sections += 1
            section = self.sections
        # The header of an article holds its headline; other headers are the site's.
        furniture = furniture or (tag in _FURNITURE_TAGS and not (tag in ("header", "figcaption") and main))
        found = [name for name in names if _FURNITURE_NAME.fullmatch(name)]
        if found and tag not in ("body", "html", *_MAIN_TAGS):
            replies = any(map(_REPLIES_NAME.fullmatch, found)) or (container is not None and container.replies)
            container = Named(container, replies)
            self.named.append(container)
        silent = silent or tag in _SILENT_TAGS or "hidden" in named or bool(_HIDDEN.search(named.get("style") or ""))
        self.links += tag == "a"
        self.items += tag in _ITEM_TAGS
        self.open.append((tag, silent, furniture, main or tag in _MAIN_TAGS or named.get("role") == "main", section,
                          container))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.block = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break

    def _close(self, i: int) -> None:
        self.links -= sum(entry[0] == "a" for entry in self.open[i:])
        self.items -= sum(entry[0] in _ITEM_TAGS for entry in self.open[i:])
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        _, silent, furniture, main, section, container = self.open[-1] if self.open else ("", False, False, False, 0, None)
        if silent:
            return
        if self.block is None:
            if not data.strip():
                return
            self.block = Block(section, main, furniture, container, self.items > 0)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len("".join(data.split()))


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and each run
    of white space turned into one space."""
    page = _Page()
    page.feed(html)
    page.close()
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = [block for block in page.blocks if block.text]
    _apply_names(blocks, page.named)
    return blocks


def _add_sizes(core: list[Block], named: list[Named]) -> None:
    """How much of the core text each named container holds. Containers come after those
    around them, so sizes are passed outwards from the last to the first."""
    for container in named:
        container.size = 0
    for block in core:
        if block.named:
            block.named.size += len(block.text)
    for container in reversed(named):
        if container.outer:
            container.outer.size += container.size


def _apply_names(blocks: list[Block], named: list[Named]) -> None:
    """Mark the blocks in containers that are named for something else. A name doesn't
    count if the container holds most of the page's article or main elements, or most
    of its text where it has none, or if no article would be left. Then it is about the
    layout. Names of replies always count."""
    text = [block for block in blocks if not block.furniture and not (block.named and block.named.replies)]
    core = [block for block in text if block.main] or text
    _add_sizes(core, named)
    total = sum(len(block.text) for block in core)
    for container in named:
        container.counts = 2 * container.size <= total or (container.outer is not None and container.outer.counts)
    if core and core[0].main and all(block.named and block.named.counts for block in core):
        for container in named:
            container.counts = container.size == 0
    for block in blocks:
        block.furniture = block.furniture or bool(block.named and block.named.counts)


def _length(text: str) -> int:
    """About how many words a text has, also in scripts without spaces between words."""
    return len(text.split()) + len(_UNSPACED.findall(text)) // 2


def _is_linked(block: Block) -> bool:
    return block.linked > MAX_LINK_SHARE * len("".join(block.text.split()))


def _first_pass(block: Block, in_list: bool) -> bool | None:
    """True for main text, False for what isn't, None if that is unclear. Inside an article,
    links count against a block only if it is ``in_list``: such a block may cite a long title."""
    if block.furniture or (_is_linked(block) and (in_list or not block.main)):
        return False
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words)
    tells = stops >= MIN_STOP_SHARE * len(words) or _SENTENCE_END.search(block.text)
    return True if _length(block.text) >= LONG_WORDS and tells else None


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the main text. An unclear block takes the label of the nearest
    decided block of its own section or, if that has none, of the page; of two as
    near, main text wins. Without any, it is main text if the page says so or has no
    decided main text at all."""
    linked = [False, *map(_is_linked, blocks), False]
    first = [_first_pass(block, block.item or linked[i] or linked[i + 2]) for i, block in enumerate(blocks)]
    if True not in first:  # a language without stop words here: length and links decide
        first = [True if label is None and _length(block.text) >= LONG_WORDS else label
                 for label, block in zip(first, blocks)]
    sections: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        if first[i] is not None:
            sections.setdefault(block.section, []).append(i)
    nearest_before, nearest_after = [None] * len(blocks), [None] * len(blocks)
    for order, nearest in ((range(len(blocks)), nearest_before), (range(len(blocks) - 1, -1, -1), nearest_after)):
        any_last, last = None, {}
        for i in order:
            nearest[i] = last.get(blocks[i].section, any_last if blocks[i].section not in sections else None)
            if first[i] is not None:
                any_last = last[blocks[i].section] = i
    kept = []
    for i, block in enumerate(blocks):
        label = first[i]
        if label is None:
            near = [(abs(i - j), not first[j]) for j in (nearest_before[i], nearest_after[i]) if j is not None]
            label = block.main or (not min(near)[1] if near else True)
        if label:
            kept.append(block)
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block. Empty for null."""
    return "\n".join(block.text for block in main_blocks(page_blocks(html or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html; other
    columns are ignored). Null or blank html has an empty text; nothing is cut off,
    and repeated rows come back as often."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(None if pd.isna(html) else html) for html in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    # As text, since pandas would turn long ids beside a null into floats.
    texts = pages.select(F.col("page_id").cast("string").alias("id"), "url", "html").mapInPandas(
        extract, "id string, url string, text string, n_chars long")
    return texts.select(F.col("id").cast("long").alias("page_id"), "url", "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
