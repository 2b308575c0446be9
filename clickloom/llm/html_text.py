"""Extract the main text of web pages using text-to-tag ratios.

This follows Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). Parser events are grouped into lines,
one per block of text, so line breaks in the source don't matter. The lines' text-to-tag ratios are smoothed with a
Gaussian kernel, then split into two clusters to find the page's content threshold.

Headings and short paragraphs have the same ratio as menu items, so lines aren't filtered individually. Instead, the
lines above the threshold identify the page's content region, which is kept as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.workers import sanitize_text, with_computed_columns

# HTML tags grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "tbody tfoot th thead tr ul".split()
)
_ROOT_TAGS = frozenset(["", "html", "body"])
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
# The keywords cover English, German, French and Spanish.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe widget "
    "anzeige fusszeile kommentare kopfzeile seitenleiste werbung "
    "bandeau commentaires partage partager publicite "
    "anuncio anuncios comentarios compartir publicidad relacionados".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an article and don't indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references far outside the Unicode range. The parser would fail to convert one with thousands of digits.
_OVERSIZED_CHARREF = re.compile(r"&#[0-9]{99,};?")

_FEED_CHUNK_SIZE = 1 << 16
# Weight multipliers for text inside an article element and for text in a region that starts with a main heading.
_ARTICLE_PRIOR = 50
_TITLE_PRIOR = 8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``: the main content of the full ``html``, without menus, ads, forms, comments or other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null or empty pages and pages without main content produce an empty string. Malformed HTML is parsed best-effort.
    Returns one row per input row, regardless of the other columns. An existing ``text`` column is replaced.

    Args:
        sigma: Standard deviation of the Gaussian smoothing kernel, in lines.
    """

    def extract_batch(batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "text": pa.array(
                [extract_page_text(html.as_py(), sigma) for html in batch], pa.string()
            )
        }

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string"
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = _LineParser().read(html)
    _unflag_content_wrappers(lines)
    contexts = [_LineContext.of(line) for line in lines]
    weights = np.array(
        [
            line.weight * _content_prior(line, context, lines)
            for line, context in zip(lines, contexts, strict=True)
        ]
    )
    if not weights.any():
        return ""
    ratios = smooth(np.sqrt(weights / [max(line.tags, 1) for line in lines]), sigma)
    threshold = min(cluster_threshold(ratios), ratios[weights > 0].max())
    content_indices = np.flatnonzero((ratios >= threshold) & (weights > 0))
    return " ".join(
        line.text
        for line in _select_content_region(
            lines, contexts, content_indices.tolist(), weights
        )
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian moving average, renormalizing the kernel at the edges."""
    radius = int(3 * sigma + 0.5)
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Split the values into two clusters with minimal squared error and return the upper cluster's minimum."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_lower * (len(sorted_values) - n_lower)
    )
    return sorted_values[separation.argmax() + 1]


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and its inherited state, spanning lines ``first_line`` to ``beyond_line`` (exclusive)."""

    tag: str = ""
    classes: str = ""
    container: _Element | None = None
    article: _Element | None = None
    furniture: _Element | None = None
    is_wrapper: bool = False
    is_unseen: bool = False
    is_link: bool = False
    first_line: int = 0
    beyond_line: int = 0

    @property
    def is_furniture(self) -> bool:
        return self.furniture is not None and not self.furniture.is_wrapper

    @property
    def is_box(self) -> bool:
        return (
            self.tag == "div"
            and bool(self.classes)
            and self.beyond_line - self.first_line == 1
        )

    @property
    def make(self) -> tuple:
        """Grouping key shared by the sections of a split article. Other elements get a unique key."""
        is_section = self.tag == "section" or (self.tag == "div" and self.classes)
        return (self.tag, self.classes, self.container) if is_section else (self,)


class _Line(NamedTuple):
    """A block's text, the number of tags since the previous line, and its non-link character count."""

    text: str
    tags: int
    unlinked: int
    element: _Element

    @property
    def weight(self) -> int:
        return 0 if self.element.is_furniture else self.unlinked


class _LineContext(NamedTuple):
    """A line's region (its article, or else its nearest multi-line container) and the elements wrapping only that line."""

    region: _Element
    wrappers: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, line: _Line) -> _LineContext:
        element, wrappers = line.element, []
        if element.article and element.article.tag == "article":
            return cls(element.article, ())
        while element.container and element is not element.article:
            if element.tag not in _PROSE_TAGS:
                if element.beyond_line - element.first_line > 1:
                    break
                wrappers.append((element.tag, element.classes))
            element = element.container
        return cls(element, tuple(wrappers))


def _unflag_content_wrappers(lines: list[_Line]) -> None:
    """Unflag boilerplate elements that contain a title and most of the page's text, whatever their tag, class or id."""
    prefix_sums = list(accumulate((line.unlinked for line in lines), initial=0))
    for line in lines:
        if line.element.tag == "h1" and (boilerplate := line.element.furniture):
            start = boilerplate.first_line
            end = boilerplate.beyond_line
            boilerplate.is_wrapper = (
                end - start > 2
                and prefix_sums[end] - prefix_sums[start] > 0.75 * prefix_sums[-1]
            )


def _content_prior(line: _Line, context: _LineContext, lines: list[_Line]) -> int:
    has_title = context.region.tag not in _ROOT_TAGS and _is_title(
        lines[context.region.first_line]
    )
    return (_ARTICLE_PRIOR if line.element.article else 1) * (
        _TITLE_PRIOR if has_title else 1
    )


def _select_content_region(
    lines: list[_Line],
    contexts: list[_LineContext],
    content_indices: list[int],
    weights: np.ndarray,
) -> list[_Line]:
    """Select the span from the first to the last line whose markup matches the highest-weighted content context."""
    context_weights: Counter[_LineContext] = Counter()
    for index in content_indices:
        context_weights[contexts[index]] += weights[index]
    best_context = max(context_weights, key=context_weights.get)

    def matches_context(index: int) -> bool:
        region, wrappers = contexts[index]
        is_prose = not wrappers and lines[index].element.tag in _PROSE_TAGS
        wrappers_match = (
            wrappers == best_context.wrappers and region.tag not in _ROOT_TAGS
        )
        return (
            weights[index] > 0
            and region.make == best_context.region.make
            and (is_prose or wrappers_match)
        )

    # Matching markup is a weak signal on pages without containers, so only lines adjacent to the content are added.
    selected = [index for index in content_indices if contexts[index] == best_context]
    if best_context.region.tag not in _ROOT_TAGS:
        selected = list(filter(matches_context, range(len(lines))))
    start, end = selected[0], selected[-1] + 1
    while start and matches_context(start - 1):
        start -= 1
    while end < len(lines) and matches_context(end):
        end += 1
    if start and _is_title(lines[start - 1]) and not _is_title(lines[start]):
        start -= 1

    region = [
        line
        for line in lines[start:end]
        if not line.element.is_furniture and not _is_link_list(line)
    ]
    if 2 * sum(line.weight for line in region if line.element.tag == "p") > sum(
        line.weight for line in region
    ):
        # When the content is mostly paragraphs, treat single-line styled divs as embedded boilerplate.
        return [line for line in region if not line.element.is_box]
    return region


def _is_title(line: _Line) -> bool:
    """Check whether a line is a title. A link-only ``h1`` outside an article is treated as the site logo."""
    return line.element.tag == "h1" and (
        line.weight > 0 or line.element.article is not None
    )


def _is_link_list(line: _Line) -> bool:
    return line.element.tag in ("div", "li", "td") and 2 * line.weight < len(line.text)


class _LineParser(HTMLParser):
    """Streaming parser that groups events into lines, tracking a stack of open elements instead of building a DOM."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element()]
        self._blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._lines: list[_Line] = []
        self._texts: list[str] = []
        self._tags = self._link_characters = 0

    def read(self, html: str) -> list[_Line]:
        html = _OVERSIZED_CHARREF.sub("\N{REPLACEMENT CHARACTER}", html)
        for start in range(0, len(html), _FEED_CHUNK_SIZE):
            self.feed(html[start : start + _FEED_CHUNK_SIZE])
        self.close()
        while self._open:
            self._close_innermost()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            if not self._open[-1].is_unseen:
                self._end_line()
            if (
                self._blocks[-1].tag == "p"
                and self._blocks[-1].is_unseen == self._open[-1].is_unseen
            ):
                self._close("p")
            if self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._blocks[-1].tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._new_element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
                self._blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")
        self._tags += 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen and element.furniture is self._blocks[-1].furniture:
            self._texts.append(data)
            if element.is_link:
                self._link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent, block = self._open[-1], self._blocks[-1]
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
        )
        element = _Element(
            tag,
            attributes.get("class") or "",
            container=block.container if block.tag in _PROSE_TAGS else block,
            article=parent.article,
            furniture=parent.furniture,
            is_unseen=parent.is_unseen
            or tag in _IGNORED_TAGS
            or (is_hidden and tag not in _ROOT_TAGS),
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            first_line=len(self._lines),
        )
        if _is_boilerplate_element(tag, attributes, parent.article is not None):
            element.furniture = element
        in_article = parent.article is not None and parent.article.tag == "article"
        if not in_article and (
            tag in ("article", "main") or attributes.get("role") == "main"
        ):
            element.article = element
        return element

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element is self._blocks[-1]:
            if not element.is_unseen:
                self._end_line()
            self._blocks.pop()
        element.beyond_line = len(self._lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._lines.append(
                _Line(
                    text,
                    self._tags,
                    max(len(text) - self._link_characters, 0),
                    self._blocks[-1],
                )
            )
            self._tags = 0
        self._texts, self._link_characters = [], 0


def _is_boilerplate_element(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    """Check whether an element is boilerplate. A header inside the article holds the title, so it doesn't count."""
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not in_article)
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    if (
        tag in _ROOT_TAGS
        or tag == "main"
        or not ("class" in attributes or "id" in attributes)
    ):
        return False
    names = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    words = {word.lower() for word in _NAME_WORDS.findall(names)}
    return not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not in_article
    )
