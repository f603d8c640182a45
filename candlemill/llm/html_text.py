"""Main text extraction from web pages using the line-block distribution algorithm (Chen 2010).

Markup is stripped so that each block of text becomes a line, layout elements become blank lines, and boilerplate is
dropped. Line lengths are then summed over a sliding window. The sums rise sharply where the article begins and fall to
zero where it ends, and the text in between is kept. Pages are processed without a shuffle.
"""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.text import text_udf

# Tag names, grouped by how they affect text extraction. FURNITURE lists the boilerplate tags.
NON_RENDERED_TAGS = (
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary td th tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header hgroup html main menu nav section "
    "table".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | LAYOUT_TAGS
FURNITURE = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share social sponsor sponsored "
    "subscribe widget".split()
)

_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(NON_RENDERED_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to parse integers with thousands of digits. Numbers that large are not valid code points anyway.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#\d{99,};?")


@dataclass(frozen=True)
class LineBlockConfig:
    """Line-block extraction settings. A block is a sliding window of ``lines`` consecutive lines.

    A block meets the content threshold if it has at least ``surge`` characters and ``share`` of the length of the
    page's longest block. The longest block always qualifies, so short articles are also extracted.
    """

    lines: int = 3
    surge: int = 80
    share: float = 0.25

    def main_lines(self, lengths: list[int]) -> list[int]:
        """Return the line indices of each run of non-empty blocks in which at least one block meets the threshold."""
        sums = [sum(lengths[line : line + self.lines]) for line in range(len(lengths))]
        peak = max(sums, default=0)
        threshold = min(peak, max(self.surge, self.share * peak))
        runs = (
            list(run)
            for non_empty, run in groupby(range(len(sums)), lambda line: sums[line] > 0)
            if non_empty
        )
        content_runs = (
            run for run in runs if max(sums[line] for line in run) >= threshold
        )
        return [
            line
            for run in content_runs
            for line in range(next(line for line in run if lengths[line]), run[-1] + 1)
        ]


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order with single spaces.
    Null pages and pages with no text yield an empty string. Unclosed and unmatched tags are tolerated. All rows are
    returned, including duplicates, and an existing ``text`` column is replaced.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source or "", config) for source in sources.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")("html"))


def extract_page_text(source: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of one page.

    If there is no ``<h1>``, no ``<article>`` or ``<main>`` text, and the result is shorter than ``config.surge``, the
    whole page may be inside a wrapper. Wrappers containing both an ``<h1>`` and boilerplate are then parsed as content.
    """
    parser = _HtmlLineParser(config.lines)
    lines = parser.lines_of(source)
    text = _extract_text_from_lines(lines, config)
    page_wrappers = parser.titled & parser.furnished
    has_content = (
        None in parser.titled
        or len(text) >= config.surge
        or any(line.standing for line in lines)
    )
    if has_content or not page_wrappers:
        return text
    return _extract_text_from_lines(
        _HtmlLineParser(config.lines, page_wrappers).lines_of(source), config
    )


def _extract_text_from_lines(lines: list["_Line"], config: LineBlockConfig) -> str:
    # Blank out everything outside <article> or <main>, if present. Ignore one that only has links to other pages.
    _, priority = max(
        ((not line.of_links, line.standing) for line in lines if line.text),
        default=(False, 0),
    )
    lines = [line if line.standing == priority else _BLANK_LINE for line in lines]
    content_indices = config.main_lines([line.length for line in lines])
    return " ".join(lines[i].text for i in content_indices if lines[i].text)


class _ElementRole(IntEnum):
    CONTENT = 0
    # Boilerplate, except for a nested <main>: some pages are wrapped in a form or a container named after its sidebar.
    WRAPPER = 1
    FURNITURE = 2


class _Line(NamedTuple):
    text: str
    # The line's contribution to the block sums. Link-heavy lines count as zero and are kept only amid other text.
    length: int
    standing: int
    of_links: bool = False


@dataclass
class _Element:
    name: str
    role: _ElementRole
    link: bool
    # Content priority: 2 inside <article>, 1 elsewhere inside <main>, and 0 outside both.
    standing: int
    # Id of the outermost enclosing wrapper, which may be this element.
    wrapper: int | None = None
    # Number of blank lines emitted before and after the element's content.
    margin: int = 0


_BLANK_LINE = _Line("", 0, 0)


class _HtmlLineParser:
    """Parses HTML into lines. ``gap`` blank lines end a text run. Wrappers in ``page_wrappers`` count as content."""

    def __init__(self, gap: int, page_wrappers: Collection[int] = ()):
        self.gap = gap
        self.page_wide = page_wrappers
        self.numbers = count()
        # Ids of the wrappers containing an <h1>, and of those containing boilerplate. None means outside any wrapper.
        self.titled: set[int | None] = set()
        self.furnished: set[int | None] = set()
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open = [_Element("", _ElementRole.CONTENT, False, 0)]
        self.open_names = Counter()

    def lines_of(self, source: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP_RE.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["name"]:
                self._add_tag(
                    markup["name"].lower(),
                    bool(markup["closing"]),
                    markup["attributes"],
                )
        self._add_text(source[position:])
        self._end_line()
        return self.lines

    def _add_text(self, text: str) -> None:
        if text and self.open[-1].role is _ElementRole.CONTENT:
            self.parts.append(html.unescape(_OVERSIZED_CHAR_REF_RE.sub("�", text)))
            self.linked += len(self.parts[-1].strip()) if self.open[-1].link else 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            priority = self.open[-1].standing
            is_link_heavy = 2 * self.linked > len(text)
            self.lines.append(
                _Line(
                    text,
                    0 if is_link_heavy and priority < 2 else len(text),
                    priority,
                    is_link_heavy,
                )
            )
        self.parts, self.linked = [], 0

    def _add_tag(self, name: str, closing: bool, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        if (
            closing
            or name == self.open[-1].name
            and name in ("a", "li", "dd", "dt", "td", "th", "tr")
        ):
            self._close(name)
        if closing:
            return
        if name in BLOCK_TAGS and name != "br":
            self._close("p")
            # A text-only container is a paragraph. One with block children is a region, separated from the next one.
            if self.open[-1].name in ("div", "td"):
                self._widen(self.gap - 1)
        if name not in VOID_TAGS and not f" {attributes}".endswith(('"/', "'/", " /")):
            self._open(name, attributes)

    def _open(self, name: str, attributes: str) -> None:
        parent = self.open[-1]
        priority = max(parent.standing, {"article": 2, "main": 1}.get(name, 0))
        inherited_role = (
            _ElementRole.CONTENT
            if name == "main" and parent.role is _ElementRole.WRAPPER
            else parent.role
        )
        own_role = (
            inherited_role
            if inherited_role is _ElementRole.FURNITURE
            else _classify_element(name, attributes, priority)
        )
        role = max(inherited_role, own_role)
        wrapper = None if role is _ElementRole.CONTENT else parent.wrapper
        if role is _ElementRole.WRAPPER and wrapper is None:
            wrapper = next(self.numbers)
            if wrapper in self.page_wide:
                role, wrapper = _ElementRole.CONTENT, None
        if name == "h1" and role is not _ElementRole.FURNITURE:
            self.titled.add(wrapper)
        elif name in LAYOUT_TAGS and own_role is not _ElementRole.CONTENT:
            self.furnished.add(parent.wrapper)
        self.open.append(
            _Element(name, role, parent.link or name == "a", priority, wrapper)
        )
        self.open_names[name] += 1
        if priority > parent.standing:
            self.lines += [_BLANK_LINE] * self.gap
        elif name in LAYOUT_TAGS:
            self._widen(1)

    def _widen(self, margin: int) -> None:
        """Increase the innermost element's margin. Skip boilerplate and article parts, which must not split a run."""
        element = self.open[-1]
        if element.standing < 2 and element.role is _ElementRole.CONTENT:
            self.lines += [_BLANK_LINE] * (margin - element.margin)
            element.margin = max(element.margin, margin)

    def _close(self, name: str) -> None:
        """Close the innermost element with this name, along with any unclosed descendants."""
        remaining = self.open_names[name] - 1
        while self.open_names[name] > remaining >= 0:
            if self.open[-1].name in BLOCK_TAGS:
                self._end_line()
            element = self.open.pop()
            self.open_names[element.name] -= 1
            self.lines += [_BLANK_LINE] * element.margin


def _classify_element(name: str, attributes: str, priority: int) -> _ElementRole:
    """Classify an element by tag and attributes. Hidden elements are boilerplate; an article's own header is not."""
    if name in FURNITURE or name == "header" and not priority:
        return _ElementRole.FURNITURE
    default_role = _ElementRole.WRAPPER if name == "form" else _ElementRole.CONTENT
    if not attributes or name in ("html", "body", "main"):
        return default_role
    values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return _ElementRole.FURNITURE
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    # Ignore classes such as "has-sidebar" or "tag-social", which describe the surrounding layout or the topic.
    own_labels = (
        label
        for label in labels
        if not label.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    words = {word for label in own_labels for word in re.findall("[a-z]+", label)}
    if not words.isdisjoint(BOILERPLATE_NAMES) or "header" in words and not priority:
        return _ElementRole.FURNITURE
    return _ElementRole.WRAPPER if "sidebar" in words else default_role
