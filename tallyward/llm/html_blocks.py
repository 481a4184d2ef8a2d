"""Parse a web page into its visible text blocks, each with text statistics and markup features."""

from __future__ import annotations

import operator
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

# HTML tags grouped by their role in a page.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in a class, id or role that commonly indicate adverts, user comments, other boilerplate, or the article.
ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts anzeige promo publicidad publicite sponsor sponsored
    werbung""".split()
)
COMMENT_WORDS = frozenset(
    """comentario comentarios comment commentaire commentaires commenti commentlist comments disqus kommentar kommentare
    replies""".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    COMMENT_WORDS,
    """alert alertdialog aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination paywall popup recommended related reply respond search share sharing side sidebar signup
    social subscribe tags toolbar topbar trending widget""".split(),
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Words that only describe position or structure, and so don't change the meaning of a class, id or role.
LAYOUT_WORDS = ARTICLE_WORDS.union(
    """area articles bar block body bottom box button buttons col column container form global icons inner item items js
    left link links list media outer page panel posts primary reader right row secondary section site slot stories text
    thread title top unit user wp wrap wrapper""".split()
)
# Boilerplate signal strength: weak (e.g. a name with unrelated words too, like ``side-effects``) or strong.
IN_PASSING, PLAINLY = 1, 2

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_START_TAG = re.compile(r"<[a-zA-Z]")
_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_STRIP_QUOTES_TABLE = str.maketrans("", "", "\"'")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block with its statistics and the features of its enclosing markup.

    ``furniture_tag`` and ``furniture_name`` are the strongest boilerplate signals among the enclosing elements, and
    ``marked_words`` is the word count of the innermost element with such a signal. ``in_article`` is positive inside
    the page's article, negative outside, and 0 if none is detected. Its magnitude is 2 if the article was detected by
    tag, and 1 if by class, id or role.
    """

    text: str
    n_words: int
    link_density: float
    is_prose: int
    is_heading: int
    furniture_tag: int = 0
    furniture_name: int = 0
    marked_words: int = 0
    in_article: int = 0


@dataclass(slots=True)
class _Element:
    """An element and its block range. ``claim`` is its article signal strength: 3 or 2 by tag, 1 by attribute."""

    tag: str
    start: int
    unseen: bool
    tag_mark: int = 0
    name_mark: int = 0
    claim: int = 0
    end: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_article: bool = False


@lru_cache(maxsize=4096)
def _classify_attribute_words(
    labels: str,
) -> tuple[frozenset[str], frozenset[str], bool]:
    """Return the strong boilerplate matches, all boilerplate matches and an article flag for a class, id and role."""
    word_sets = [
        {part.lower() for part in _NAME_PARTS.findall(label)}
        for label in labels.split()
    ]
    strong_matches = BOILERPLATE_WORDS & set().union(
        *[words for words in word_sets if words - BOILERPLATE_WORDS <= LAYOUT_WORDS]
    )
    is_article = any(
        words & ARTICLE_WORDS and not words & BOILERPLATE_WORDS - {"header"}
        for words in word_sets
    )
    return strong_matches, BOILERPLATE_WORDS & set().union(*word_sets), is_article


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.marked: list[_Element] = []
        self._open = [_Element("", 0, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._after_break = False

    def _end_block(self) -> None:
        if self._parts:
            if words := "".join(self._parts).split():
                text, tag = " ".join(words), self._open[-1].tag
                link_density = self._link_chars / (len(text) - len(words) + 1)
                # Count one word per twelve characters for languages written without spaces.
                n_words = max(len(words), len(text) // 12)
                self.blocks.append(
                    Block(
                        text,
                        n_words,
                        link_density,
                        int(tag in PROSE_TAGS),
                        int(tag in HEADING_TAGS),
                    )
                )
            self._parts, self._link_chars = [], 0

    def _pop(self) -> _Element:
        element = self._open.pop()
        element.end = len(self.blocks)
        self._n_open[element.tag] -= 1
        self._open[-1].has_headline |= element.has_headline or element.tag == "h1"
        self._open[-1].has_main |= element.has_main or element.tag == "main"
        self._open[-1].has_article |= element.has_article or element.tag == "article"
        if self._link_depth > len(self._open):
            self._link_depth = 0
        if (
            element.tag in ("div", "section")
            and not self._n_open["article"]
            and self._announces_comments(element)
        ):
            element.name_mark = PLAINLY
        if element.tag_mark or element.name_mark or element.claim:
            self.marked.append(element)
        return element

    def _announces_comments(self, element: _Element) -> bool:
        """Return whether the element starts with a heading like "12 Comments"."""
        if (
            element.start == element.end
            or element.has_headline
            or not self.blocks[element.start].is_heading
        ):
            return False
        return (
            self.blocks[element.start].text.lower().strip("0123456789():. ")
            in COMMENT_WORDS
        )

    def _mark(self, element: _Element, labels: str) -> None:
        strong_matches, all_matches, is_article = _classify_attribute_words(labels)
        # An article can have its own header, and its sections can be named after any topic, such as "search".
        exempt = {"header"} if self._n_open["article"] or is_article else set()
        if (
            element.tag == "section"
            and self._n_open["article"]
            and len(labels.split()) == 1
        ) or is_article:
            strong_matches = strong_matches & (
                COMMENT_WORDS | ADVERT_WORDS | {"related", "newsletter", "share"}
            )
        element.tag_mark = PLAINLY * (
            element.tag in BOILERPLATE_TAGS and element.tag not in exempt
        )
        element.name_mark = (
            PLAINLY
            if strong_matches - exempt
            else IN_PASSING * bool(all_matches - exempt)
        )
        element.claim = {"article": 3, "main": 2}.get(element.tag, int(is_article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = self._open[-1].unseen
        if tag in BLOCK_TAGS and not hidden:
            self._end_block()
        if tag in BLOCK_TAGS and (
            self._open[-1].tag == "p" or self._open[-1].tag == tag in _CLOSED_BY_SIBLING
        ):
            self._pop()
            hidden = self._open[-1].unseen
        if tag == "br" and not hidden:
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        hidden = hidden or tag in NON_TEXT_TAGS or "hidden" in attributes
        hidden = (
            hidden
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"] or ""))
        )
        labels = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        # Treat inline adverts as hidden, so that the surrounding paragraph stays a single block.
        hidden = hidden or bool(
            labels
            and tag not in BLOCK_TAGS
            and _classify_attribute_words(labels)[0] & ADVERT_WORDS
        )
        if (
            (hidden or tag in BLOCK_TAGS)
            and tag not in VOID_TAGS
            and tag not in ("html", "body")
        ):
            element = _Element(tag, len(self.blocks), hidden)
            if not hidden and (
                attributes or tag in BOILERPLATE_TAGS or tag in ("article", "main")
            ):
                self._mark(element, labels)
            self._open.append(element)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if self._n_open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._link_depth:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Older Python versions raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def _settle_unfinished(self) -> None:
        """Close a tag with an unclosed quote at its first ``>``, and drop unterminated markup, as browsers do.

        Older Python versions would emit it as text, and rescan the rest of the page for every ``<`` in it.
        """
        # Only the last quote of each kind in the page can be unclosed.
        for _ in _STRIP_QUOTES_TABLE:
            tag, delimiter, rest = self.rawdata.partition(">")
            if delimiter and _START_TAG.match(tag):
                self.rawdata = ""
                self.feed(tag.translate(_STRIP_QUOTES_TABLE) + delimiter + rest)
        if _MARKUP.match(self.rawdata):
            self.rawdata = ""

    def close(self) -> None:
        self._settle_unfinished()
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._pop()


def _coverage_mask(elements: list[_Element], n_blocks: int) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _compute_article_flags(
    elements: list[_Element], content_word_counts: list[int]
) -> list[int]:
    """Compute ``in_article`` for each block.

    Use the strongest article signal whose elements contain over a third of the non-boilerplate words or, if detected
    by tag, a headline. The check is needed because teasers use article markup too.
    """
    word_offsets = [0, *accumulate(content_word_counts)]
    for min_strength, weight in ((3, 2), (2, 2), (1, 1)):
        candidates = [
            el
            for el in elements
            if el.claim >= min_strength
            and word_offsets[el.end] > word_offsets[el.start]
        ]
        article_mask = _coverage_mask(candidates, len(content_word_counts))
        has_headline = min_strength > 1 and any(el.has_headline for el in candidates)
        if (
            has_headline
            or 3 * sum(compress(content_word_counts, article_mask)) > word_offsets[-1]
        ):
            return [weight if is_inside else -weight for is_inside in article_mask]
    return [0] * len(content_word_counts)


def _innermost_word_counts(
    elements: list[_Element], word_offsets: list[int]
) -> list[int]:
    """Return the word count of each block's innermost enclosing element, or 0 if it has none."""
    pending = sorted(elements, key=lambda el: (-el.start, el.end))
    stack = []
    word_counts = []
    for block_index in range(len(word_offsets) - 1):
        while pending and pending[-1].start <= block_index:
            stack.append(pending.pop())
        while stack and stack[-1].end <= block_index:
            stack.pop()
        word_counts.append(
            word_offsets[stack[-1].end] - word_offsets[stack[-1].start] if stack else 0
        )
    return word_counts


def parse_blocks(html: str) -> list[Block]:
    """Return the text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    blocks = parser.blocks
    word_offsets = [0, *accumulate(block.n_words for block in parser.blocks)]

    boilerplate = [el for el in parser.marked if el.tag_mark or el.name_mark]
    for el in boilerplate:
        # A form or ``sidebar-left`` div that wraps the whole page is only weak evidence of boilerplate.
        has_most_words = (
            2 * (word_offsets[el.end] - word_offsets[el.start]) > word_offsets[-1]
        )
        wraps_page = (
            el.has_article or has_most_words
            if el.tag == "form"
            else has_most_words and el.has_headline
        )
        if el.has_main or el.tag == "main" or (wraps_page and el.tag != "header"):
            el.tag_mark, el.name_mark = min(el.tag_mark, IN_PASSING), min(
                el.name_mark, IN_PASSING
            )

    def get_max_signals(field: str) -> list[int]:
        elements_by_level = (
            [el for el in boilerplate if getattr(el, field) >= level]
            for level in (IN_PASSING, PLAINLY)
        )
        return list(
            map(
                operator.add,
                *[
                    _coverage_mask(elements, len(blocks))
                    for elements in elements_by_level
                ],
            )
        )

    tag_signals = get_max_signals("tag_mark")
    name_signals = get_max_signals("name_mark")
    content_word_counts = [
        0 if PLAINLY in signals else block.n_words
        for block, *signals in zip(blocks, tag_signals, name_signals)
    ]
    markup_features = zip(
        tag_signals,
        name_signals,
        _innermost_word_counts(boilerplate, word_offsets),
        _compute_article_flags(parser.marked, content_word_counts),
    )
    return [
        Block(*block[:5], *features) for block, features in zip(blocks, markup_features)
    ]
