"""Main content extraction from web pages, based on line-block text density.

Stripping the markup leaves one line per text block, with blank lines where the layout separates blocks. Text lengths
are summed over a sliding window of lines. Prose keeps this density high, while menus and layout gaps bring it to
zero. The main content lies between a sharp rise in density and the next drop to zero.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight multipliers for choosing the article's anchor segment: a bonus for containing the page heading, and a penalty
# for being inside a suspected boilerplate container.
HEADING_BONUS = 4
SUSPECT_WEIGHT_FACTOR = 0.5

# HTML tags, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe xmp".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LANDMARK_TAGS = frozenset("article main".split())
_CONTAINER_TAGS = frozenset("center div section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary "
    "table th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = _LANDMARK_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS | _BOILERPLATE_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in class, id and role attributes: those that indicate boilerplate, ambiguous ones that could also be an
# article's topic, and those that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "footer gdpr masthead nav navbar newsletter pager pagination popup promo signup sponsored subscribe toolbar "
    "topbar".split()
)
_SUSPECT_WORDS = frozenset(
    "advertising alert banner complementary dialog disclaimer discussion foot menu modal navigation notice related "
    "replies reply search share side sidebar social sponsor widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container content form icons inline inner item items left "
    "links list main outer page panel post posts primary right secondary section site slot stories top wrap "
    "wrapper".split()
)

# Patterns that match the start of a comment section and of a copyright notice.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|(leave|add|post|write) a (comment|reply)|\S+( \S+)? (says|wrote|commented):.*",
    re.IGNORECASE,
)
_COPYRIGHT_PATTERN = re.compile(
    r"©|(\(c\)|copyright) (©|\(c\)|(\S+ ){0,3}\d{4})", re.IGNORECASE
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


class Line(NamedTuple):
    """A text block. ``weight`` is its length without spaces and links; ``landmark`` is the enclosing article or main.

    ``container`` is that landmark, falling back to the outermost enclosing container. ``doubt`` is the innermost
    enclosing container whose name marks it as suspected, but not definite, boilerplate.
    """

    text: str = ""
    weight: int = 0
    landmark: "_Element | None" = None
    is_heading: bool = False
    container: "_Element | None" = None
    doubt: "_Element | None" = None
    is_paragraph: bool = False


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    is_furniture: bool = False
    is_doubtful: bool = False
    blocks: int = 0
    paragraphs: int = 0
    has_heading: bool = False
    has_main: bool = False

    @property
    def is_stripped(self) -> bool:
        """Whether to drop this element as boilerplate. Forms and containers that wrap the main content are kept."""
        may_wrap = (
            self.tag in _CONTAINER_TAGS
            or self.tag in _LANDMARK_TAGS
            or self.tag == "form"
        )
        return self.is_furniture and not (
            self.has_main or may_wrap and self.has_heading and self.paragraphs > 1
        )


class _Stretch(NamedTuple):
    """A segment of consecutive lines, from a rise in text density to the next drop to zero."""

    rank: tuple[bool, bool, bool]
    weight: int
    surges: bool
    has_heading: bool
    containers: set[_Element | None]
    lines: list[Line]

    @property
    def doubt(self) -> _Element | None:
        return self.lines[0].doubt

    @property
    def claim(self) -> tuple[tuple[bool, bool, bool], float]:
        return self.rank, self.weight * (HEADING_BONUS if self.has_heading else 1) * (
            SUSPECT_WEIGHT_FACTOR if self.doubt else 1
        )

    def is_peer_of(self, anchor: "_Stretch") -> bool:
        """Return whether this segment has at least half the anchor's weight.

        If only the heading distinguishes the article from other containers, it must outweigh the anchor instead.
        """
        if anchor.has_heading and not self.has_heading and not self.rank[1]:
            return self.weight > anchor.weight
        return 2 * self.weight >= anchor.weight

    def may_continue(self, preceding_texts: set[str]) -> bool:
        """Return whether this segment has a paragraph not seen before the article and is not in a separate column."""
        is_column = any(
            container and container.tag in ("td", "article")
            for container in self.containers
        )
        return not is_column and any(
            line.is_paragraph and line.text not in preceding_texts
            for line in self.lines
        )


def extract_article_text(
    html_col: Column | str, window_lines: int = 3, min_window_chars: int = 80
) -> Column:
    """Extract each page's article text in document order, one block per line, with character references decoded.

    Whitespace within a block is collapsed to one space. Null pages and pages with only boilerplate and links yield an
    empty string. Unclosed and unmatched tags are tolerated, and runtime is linear in page length. Pages are processed
    independently: duplicate rows get the same text, empty input yields no rows, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        sources = (
            (source.as_py() or b"").decode(errors="replace")
            for source in pages.cast(pa.large_binary())
        )
        articles = (
            select_main_lines(
                strip_markup(source, window_lines), window_lines, min_window_chars
            )
            for source in sources
        )
        return pa.array(map("\n".join, articles), pa.string(), size=len(pages))

    return extract_main_text(html_col)


def select_main_lines(
    lines: list[Line], window_lines: int, min_window_chars: int
) -> list[str]:
    """Segment the lines by text density and return the text of those that belong to the article.

    A segment is a candidate if its window sum reaches ``min_window_chars`` or, to allow for very short articles, if it
    has the heading or is in the page's only landmark. Segments in ``article`` rank first, then those in ``main``, then
    the rest, with ties broken by weight. The top segment is the anchor, from which the others are selected.
    """
    prefix_sums = list(accumulate((line.weight for line in lines), initial=0))
    window_sums = [
        prefix_sums[min(start + window_lines, len(lines))] - prefix_sums[start]
        for start in range(len(lines))
    ]
    has_one_landmark = (
        len({line.landmark for line in lines if line.weight and line.landmark}) == 1
    )
    segments = []
    for has_text, run in groupby(
        range(len(lines)), lambda index: window_sums[index] > 0
    ):
        if has_text:
            text_indices = [index for index in run if lines[index].weight]
            start, end = text_indices[0], text_indices[-1] + 1
            landmark = lines[start].landmark
            has_heading = any(lines[index].is_heading for index in text_indices)
            is_dense = max(window_sums[start:end]) >= min_window_chars
            is_candidate = (
                is_dense or has_heading or bool(landmark) and has_one_landmark
            )
            rank = (
                is_candidate,
                bool(landmark),
                bool(landmark) and landmark.tag == "article",
            )
            weight = prefix_sums[end] - prefix_sums[start]
            containers = {lines[index].container for index in text_indices}
            if landmark:
                start -= _count_adjacent_link_lines(
                    lines[max(start - window_lines, 0) : start][::-1]
                )
                end += _count_adjacent_link_lines(lines[end : end + window_lines])
            segments.append(
                _Stretch(
                    rank, weight, is_dense, has_heading, containers, lines[start:end]
                )
            )
    return [
        line.text
        for segment in _select_article_stretches(segments)
        for line in segment.lines
        if line.text
    ]


def _select_article_stretches(segments: list[_Stretch]) -> list[_Stretch]:
    """Select the anchor's whole landmark or, if it has none, its container from the first dense segment to the last.

    Other segments of the same rank are included if they have comparable weight, or follow the anchor and may continue
    it. Outside an ``article`` element, selection stops at the comment section. Suspected boilerplate containers are
    excluded unless they also contain the anchor.
    """
    if not segments:
        return []
    anchor_index, anchor = max(enumerate(segments), key=lambda item: item[1].claim)
    comment_starts = (
        i
        for i, segment in enumerate(segments)
        if i > anchor_index
        and _COMMENTS_HEADING_PATTERN.fullmatch(segment.lines[0].text)
    )
    candidates = segments if anchor.rank[2] else segments[: next(comment_starts, None)]
    eligible = {
        index: segment
        for index, segment in enumerate(candidates)
        if segment.doubt in (None, anchor.doubt)
    }
    container_indices = {
        index
        for index, segment in eligible.items()
        if segment.containers & anchor.containers
    }
    core_indices = [
        index
        for index in container_indices
        if index == anchor_index or anchor.rank[1] or segments[index].surges
    ]
    selected_indices = container_indices.intersection(
        range(min(core_indices), max(core_indices) + 1)
    )
    preceding_texts = {
        line.text
        for segment in segments[: min(selected_indices)]
        for line in segment.lines
    }
    for index, segment in eligible.items():
        has_anchor_rank = segment.rank[0] and segment.rank == anchor.rank
        if has_anchor_rank and (
            segment.is_peer_of(anchor)
            or index > anchor_index
            and segment.may_continue(preceding_texts)
        ):
            selected_indices.add(index)
    return [segments[index] for index in sorted(selected_indices)]


def _count_adjacent_link_lines(adjacent_lines: list[Line]) -> int:
    """Count the link-only lines next to a segment. Return 0 if they fill the window, which indicates a menu."""
    return next(
        (count for count, line in enumerate(adjacent_lines) if not line.text), 0
    )


def strip_markup(source: str, window_lines: int) -> list[Line]:
    """Convert HTML to lines of text, removing tags, scripts, styles and boilerplate elements."""
    lines, text_parts, link_parts = [], [], []
    open_tags = Counter()
    landmarks, suspect_stack, stripped_element, outer_container = (
        [None],
        [None],
        None,
        None,
    )

    def flush_line(num_blanks: int) -> None:
        if words := "".join(text_parts).split():
            weight = sum(map(len, words)) - (
                0 if open_tags["h1"] else sum(map(len, "".join(link_parts).split()))
            )
            text = " ".join(words)
            container = landmarks[-1] or outer_container
            if not open_tags["article"] and _COPYRIGHT_PATTERN.match(text):
                text, weight = "", 0
            lines.append(
                Line(
                    text,
                    weight,
                    landmarks[-1],
                    open_tags["h1"] > 0,
                    container,
                    suspect_stack[-1],
                    open_tags["p"] > 0,
                )
            )
        text_parts.clear()
        link_parts.clear()
        # Keep a heading with the content that follows it, even if they are in different containers.
        if num_blanks >= window_lines or not (lines and lines[-1].is_heading):
            lines.extend([Line()] * num_blanks)

    for depth_delta, node in _parse(source):
        if stripped_element:
            stripped_element = None if node is stripped_element else stripped_element
        elif not depth_delta:
            text_parts.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"\1", node))
                if "&" in node
                else node
            )
            if open_tags["a"]:
                link_parts.append(text_parts[-1])
        elif node.is_stripped:
            stripped_element = node
            if node.tag in _BLOCK_TAGS:
                flush_line(0)
        else:
            within_article = open_tags["article"] > (
                node.tag == "article" and depth_delta < 0
            )
            if node.tag in _BLOCK_TAGS:
                flush_line(
                    0 if within_article else _count_padding_lines(node, window_lines)
                )
            if node.tag in _LANDMARK_TAGS and not within_article:
                landmarks = (
                    [*landmarks[-2:], node]
                    if depth_delta > 0
                    else landmarks[:-1] or [None]
                )
            if node.tag in _CONTAINER_TAGS and outer_container in (None, node):
                outer_container = node if depth_delta > 0 else None
            if node.is_doubtful and depth_delta > 0:
                suspect_stack.append(node)
            elif node.is_doubtful:
                suspect_stack.pop()
            open_tags[node.tag] += depth_delta
    flush_line(window_lines)
    return lines


def _count_padding_lines(element: _Element, window_lines: int) -> int:
    """Return the number of blank lines to insert on each side of an element.

    One multi-block container does not bring the density to zero, but two adjacent ones do.
    """
    if element.tag in _LANDMARK_TAGS or element.is_doubtful and not element.has_heading:
        return window_lines
    if element.tag not in _CONTAINER_TAGS:
        return 0
    return (
        window_lines - 1
        if element.blocks > 1 and element.tag != "section"
        else (window_lines - 1) // 2
    )


def _parse(source: str) -> list[tuple[int, "str | _Element"]]:
    """Parse HTML into properly nested text (0), start (+1) and end (-1) events, with content statistics per element."""
    events = []
    stack = [_Element("")]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            element, parent = stack.pop(), stack[-1]
            open_tags[element.tag] -= 1
            events.append((-1, element))
            if not element.is_stripped:
                parent.blocks += element.blocks or element.tag in _BLOCK_TAGS
                parent.paragraphs += element.paragraphs + (element.tag == "p")
                parent.has_heading |= element.has_heading or element.tag == "h1"
                parent.has_main |= element.has_main or element.tag == "main"
                parent.has_main |= element.has_heading and element.tag == "article"
            if element.tag == tag:
                break

    for text, markup in _tokenize(source):
        if text:
            events.append((0, text))
        if not markup or not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if markup["end"]:
            close_tag(tag)
            continue
        if tag in _BLOCK_TAGS and tag != "br":
            close_tag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
            close_tag(tag)
        in_landmark = open_tags["article"] + open_tags["main"] > 0
        stack.append(_classify_element(tag, markup["attributes"], in_landmark))
        open_tags[tag] += 1
        events.append((1, stack[-1]))
        if (
            tag in _VOID_TAGS
            or tag in _NON_CONTENT_TAGS
            and markup["attributes"].endswith("/")
        ):
            close_tag(tag)
    while len(stack) > 1:
        close_tag(stack[-1].tag)
    return events


def _tokenize(source: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield ``(preceding_text, markup)`` for each markup match, then ``(trailing_text, None)``."""
    offset = 0
    for markup in _MARKUP_PATTERN.finditer(source):
        yield source[offset : markup.start()], markup
        offset = markup.end()
    yield source[offset:], None


def _classify_element(tag: str, attributes: str, in_landmark: bool) -> _Element:
    """Classify an element as content or boilerplate by tag and attributes. An article's own header is content."""
    if (
        tag in _NON_CONTENT_TAGS
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and in_landmark)
    ):
        return _Element(tag, is_furniture=True)
    if not attributes or tag in ("html", "body", "main"):
        return _Element(tag)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element = _Element(
        tag,
        is_furniture="hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )
    for attribute in ("class", "id", "role") if tag in _BLOCK_TAGS else ():
        for name in _STATE_CLASS_PATTERN.sub("", values.get(attribute, "")).split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            element.is_furniture |= _is_boilerplate_name(
                words, tag, attribute == "id", in_landmark
            )
            element.is_doubtful |= (
                tag == "div"
                and not in_landmark
                and not _SUSPECT_WORDS.isdisjoint(words)
            )
    return element


def _is_boilerplate_name(
    words: list[str], tag: str, is_id: bool, in_landmark: bool
) -> bool:
    """Return whether the words of a class, id or role indicate boilerplate.

    IDs inside an article are often generated from its headings, so they only match if every word is a known keyword.
    """
    has_boilerplate_word = (
        not _BOILERPLATE_WORDS.isdisjoint(words)
        or "header" in words
        and not in_landmark
    )
    has_only_keywords = not set(words).difference(
        _BOILERPLATE_WORDS, _SUSPECT_WORDS, _LAYOUT_WORDS
    )
    if is_id and tag in _HEADING_TAGS:
        return False
    if has_boilerplate_word:
        return has_only_keywords or not (is_id and in_landmark)
    is_content_name = (
        is_id and in_landmark and tag == "section" or words[:1] == ["content"]
    )
    return (
        has_only_keywords
        and not is_content_name
        and not _SUSPECT_WORDS.isdisjoint(words)
    )
