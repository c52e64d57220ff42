"""Extract the main text of web pages using text-to-tag ratios.

The standard library's streaming parser splits a page into lines, one per text block. The
text-to-tag ratio is high in prose and low in menus. Ratios are smoothed with a Gaussian kernel, so
that a short line among long ones counts as content, then split into two clusters by Otsu's method
(Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", 2010). Lines in the high-ratio
cluster determine which element is the content region. Lines that the markup identifies as
boilerplate, such as footers or comments, have a ratio of 0 and are never returned.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm.columns import text_or_empty, with_computed_columns

# HTML tags, grouped by their effect on text flow.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set("article body center div html main section td".split())
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# ARIA roles and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_SEMANTIC_NAME_PATTERN = re.compile(r"(?<![^\W_])[A-Za-z]+\d{0,2}(?![^\W_])")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Score multiplier that favors the region following the page title over text elsewhere.
_TITLE_WEIGHT = 5


@dataclass(eq=False)
class _Element:
    """An HTML element and the range of lines it spans."""

    tag: str
    parent: "_Element | None"
    first: int
    end: int = 0
    classes: str = ""
    is_unseen: bool = False
    is_link: bool = False
    is_chrome: bool = False
    is_main: bool = False
    holds_title: bool = False
    holds_main: bool = False
    declared: "_Element | None" = None
    container: "_Element | None" = None

    @property
    def kind(self) -> object:
        """Grouping key shared by siblings that appear to belong to the same content."""
        is_groupable = self.classes or self.tag == "section"
        return (self.parent, self.tag, self.classes) if is_groupable else self


@dataclass
class _Line:
    text: str
    link_chars: int
    tags: int
    block: _Element

    @property
    def is_links(self) -> bool:
        return 2 * self.link_chars > len(self.text)


class _LineParser(HTMLParser):
    """Parse a page into text lines, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("html", None, 0)]
        self._current = self.elements[0]
        self._blocks = [self._current]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def read(self, html: str) -> None:
        # Unlike a browser, HTMLParser fails on unknown marked sections and oversized charrefs.
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<!-[")))
        self.close()
        self._end_line()
        while self._current.parent:
            self._close_current()
        self._current.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_line()
            if self._blocks[-1].tag == "p":
                self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._current.tag,
            self._blocks[-1].tag,
        ):
            self._close(tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._current = _create_element(
                tag, dict(attrs), self._current, len(self.lines)
            )
            self.elements.append(self._current)
            self._open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._blocks.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._current.is_link

    def _close(self, tag: str) -> None:
        while self._close_current() != tag:
            pass

    def _close_current(self) -> str:
        closed = self._current
        parent = self._current.parent
        if closed.tag in _BLOCK_TAGS:
            self._end_line()
            self._blocks.pop()
        closed.end = len(self.lines)
        closed.holds_main |= closed.tag == "article" and closed.holds_title
        parent.holds_title |= closed.holds_title
        parent.holds_main |= closed.holds_main
        self._open[closed.tag] -= 1
        self._current = parent
        return closed.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                _Line(text, link_chars, max(self._tags, 1), self._blocks[-1])
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _create_element(
    tag: str, attrs: dict[str, str | None], parent: _Element, start_line: int
) -> _Element:
    element = _Element(tag, parent, start_line, classes=attrs.get("class") or "")
    element.is_unseen = parent.is_unseen or tag in _NON_CONTENT_TAGS
    element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
    element.is_chrome = tag in _BOILERPLATE_TAGS
    element.holds_title = tag == "h1"
    element.holds_main = tag == "main" or attrs.get("role") == "main"
    element.is_main = element.holds_main or tag == "article"
    if attrs.keys() - {"href"} and tag not in ("html", "body"):
        names = _MODIFIER_CLASS_PATTERN.sub("", element.classes)
        if tag not in _HEADING_TAGS:
            names += f" {attrs.get('id') or ''}"
        element.is_chrome |= attrs.get(
            "role"
        ) in _BOILERPLATE_ROLES or _has_boilerplate_name(names)
        element.is_unseen |= (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
            or (element.is_chrome and tag not in _BLOCK_TAGS)
        )
    return element


def _has_boilerplate_name(names: str) -> bool:
    """Check classes and ids for boilerplate keywords, ignoring generated names like "c9ad01"."""
    semantic_names = " ".join(_SEMANTIC_NAME_PATTERN.findall(names))
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(semantic_names)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average, renormalizing the weights to sum to 1 at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums, weights = (
        np.convolve(series, kernel) for series in (values, np.ones(len(values)))
    )
    return (sums / weights)[radius:-radius]


def above_otsu_threshold(values: np.ndarray) -> np.ndarray:
    """Return a mask of values above the threshold that minimizes within-cluster variance."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    ordered = np.sort(values)
    n_below = np.arange(1, len(values))
    between_variance = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return values >= ordered[between_variance.argmax() + 1]


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the text blocks of a page's content region, joined by spaces."""
    page = _LineParser()
    page.read(html)
    _propagate_roles(page.elements, page.lines)
    eligible = np.array([not line.block.is_chrome for line in page.lines], bool)
    in_main = eligible & np.array(
        [bool(line.block.declared) for line in page.lines], bool
    )
    text_lengths = (
        np.array([len(line.text) - line.link_chars for line in page.lines]) * eligible
    )
    if (
        page.elements[0].holds_main
        or 2 * text_lengths[in_main].sum() > text_lengths.sum()
    ):
        text_lengths = (
            text_lengths * in_main if text_lengths[in_main].any() else text_lengths
        )
    text_lengths = text_lengths * np.array(
        [not line.is_links for line in page.lines], bool
    )
    if not text_lengths.any():
        return ""

    ratios = text_lengths / [line.tags for line in page.lines]
    is_content = (
        above_otsu_threshold(gaussian_smooth(ratios, sigma)) | (ratios == ratios.max())
    ) & (text_lengths > 0)
    regions = [line.block.declared or line.block.container for line in page.lines]
    title_region = _find_region_after_title(page.lines, regions, text_lengths)
    scores = Counter()
    for region, length, line_is_content in zip(
        regions, text_lengths.tolist(), is_content.tolist()
    ):
        scores[region] += length * (
            _TITLE_WEIGHT if region is title_region else line_is_content
        )
    region_lines = _select_region_lines(scores.most_common(1)[0][0], page, is_content)
    return " ".join(line.text for line in region_lines if _is_content_line(line))


def _find_region_after_title(
    lines: list[_Line], regions: list[_Element], text_lengths: np.ndarray
) -> _Element | None:
    """Return the region of the first text after the page title, if there is exactly one title."""
    titles = [i for i in np.flatnonzero(text_lengths) if lines[i].block.tag == "h1"]
    following = (
        np.flatnonzero(text_lengths[titles[0] + 1 :]) if len(titles) == 1 else []
    )
    return regions[titles[0] + 1 + following[0]] if len(following) else None


def _propagate_roles(elements: list[_Element], lines: list[_Line]) -> None:
    """Propagate boilerplate flags and region membership from parents to children."""
    char_offsets = np.cumsum([0, *(len(line.text) for line in lines)]).tolist()
    elements[0].container = elements[0]
    multiline_kinds = {
        element.kind for element in elements if element.end - element.first > 1
    }
    for element in elements[1:]:
        parent = element.parent
        outer_region = element.parent.declared
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        is_wrapper_tag = element.tag in _CONTAINER_TAGS or element.tag == "form"
        if element.holds_main or (
            is_wrapper_tag and element.holds_title and has_most_text
        ):
            element.is_chrome = False
        # Treat nested articles as comments. Keep headings in an article's header as its title.
        is_comment = (
            element.tag == "article" and outer_region and outer_region.tag == "article"
        )
        in_content_header = (
            parent.tag == "header" and outer_region and not parent.parent.is_chrome
        )
        if not (in_content_header and element.tag in _HEADING_TAGS):
            element.is_chrome |= parent.is_chrome or bool(
                is_comment and not element.holds_main
            )
        element.declared = element if element.is_main else outer_region
        is_container = (
            element.tag in _CONTAINER_TAGS and element.kind in multiline_kinds
        )
        element.container = element if is_container else parent.container


def _select_region_lines(
    region: _Element, page: _LineParser, is_content: np.ndarray
) -> list[_Line]:
    """Return the region's lines, expanded or trimmed unless it is marked up as main content."""
    lines = page.lines
    if region.is_main:
        return lines[region.first : region.end]

    def get_direct_line_indices(
        container: _Element, tags: set[str] = _BLOCK_TAGS
    ) -> list[int]:
        blocks = enumerate(line.block for line in lines)
        return [
            i
            for i, block in blocks
            if block.container is container and block.tag in tags
        ]

    if region.tag in ("html", "body"):
        prose_indices = get_direct_line_indices(region, _PROSE_TAGS)
        content_indices = [i for i in get_direct_line_indices(region) if is_content[i]]
        is_prose = is_content[prose_indices].any() or not content_indices
        return [lines[i] for i in (prose_indices if is_prose else content_indices)]

    # An article may span several elements, with its title and lead paragraph outside them.
    parts = [part for part in page.elements if part.kind == region.kind]
    indices = [i for part in parts for i in range(part.first, part.end)]
    if not any(part.holds_title for part in parts):
        outer_container = region.parent.container
        if outer_container.holds_title and outer_container.tag not in ("html", "body"):
            indices = sorted(
                indices + get_direct_line_indices(outer_container, _PROSE_TAGS)
            )
        preceding = [i for i in range(indices[0]) if _is_content_line(lines[i])][-1:]
        indices = [i for i in preceding if lines[i].block.tag == "h1"] + indices
    return [lines[i] for i in indices]


def _is_content_line(line: _Line) -> bool:
    is_prose = line.block.tag == "p" or line.block.tag in _HEADING_TAGS
    return not line.block.is_chrome and (is_prose or not line.is_links)


def with_main_text(
    pages: DataFrame, sigma: float = 1.0, html_col: str = "html"
) -> DataFrame:
    """Add each page's main `text` and its length in code points, `n_chars`.

    `sigma` is the smoothing width, in lines. Character references are decoded and consecutive
    whitespace is collapsed to one space. Pages are parsed in full regardless of length, nesting
    depth or malformed markup. Null and boilerplate-only pages produce an empty string. Ties between
    regions go to the first one. Rows are processed independently. Existing `text` and `n_chars`
    columns are overwritten, and all other columns are preserved.
    """

    def extract(batch: pa.Array) -> list:
        texts = pa.array(
            [extract_main_text(html, sigma) for html in batch.to_pylist()], pa.utf8()
        )
        return [texts, pc.utf8_length(texts)]

    return with_computed_columns(
        pages, text_or_empty(html_col), extract, "text string, n_chars bigint"
    )
