"""Split an HTML page into leaf blocks and compute ancestor and text features for each block.

A leaf block is a run of text uninterrupted by block-level tags. Hidden inline elements, inline ads
and custom elements named after a page section are also treated as block-level. The parser accepts
any input, closes elements implicitly as a browser would, and runs in linear time.
"""

import html
import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Block-level elements, elements whose content is not page text, void elements, and the elements
# that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu
    nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
OPAQUE_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript script style svg template textarea
    title video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Keywords that commonly identify page sections in tags, classes, ids and ARIA roles. They are only
# features: the model learns their weights.
SECTION_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination topnav",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "button fieldset form label login newsletter search select signup subscribe",
    "comment": "comment comments discussion disqus feedback replies reply responses thread",
    "extras": "author byline meta share sharing social tags",
    "content": "article content entry main post story",
}

_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.I) for tag in OPAQUE_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{8})0*+(\d{0,8})\d*")
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
_SENTENCE_ENDS = frozenset(".!?…。！？")
_FEATURE_CROSSES = (
    ("densest", "home"),
    ("tag", "densest"),
    ("tag", "home"),
    ("tag", "usual"),
    ("thirds", "densest"),
    ("usual", "home"),
    ("words", "usual"),
)


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element spanning the leaf blocks from ``first`` to ``last`` (exclusive).

    ``named`` holds the element's own section labels, ``parts`` also includes those of all its
    ancestors, and ``nearest`` holds those of the closest labelled element, starting from this one.
    """

    tag: str
    parent: "_Element | None"
    named: frozenset[str]
    depth: int
    first: int
    last: int = 0
    parts: frozenset[str] = frozenset()
    nearest: frozenset[str] = frozenset()

    @property
    def is_plain(self) -> bool:
        """True unless labelled as boilerplate, which includes comments marked up as articles."""
        return self.nearest <= {"content"} and "comment" not in self.parts


class _Leaf(NamedTuple):
    text: str
    element: _Element
    link_share: float
    breaks: int


class LeafBlock(NamedTuple):
    text: str
    features: tuple[str, ...]


def extract_leaf_blocks(page: str) -> list[LeafBlock]:
    """Return the leaf blocks in document order, with entities decoded and whitespace collapsed."""
    title, elements, leaves = _read(page)
    if not leaves:
        return []
    headline_idx = _find_headline(leaves, title)
    _propagate_sections(elements, leaves, headline_idx)
    (densest, dominant_tag), article_container = _find_densest_element(
        leaves
    ), _home_of(leaves, headline_idx)
    prose_lengths = [
        len(leaf.text) * (1 - leaf.link_share) * leaf.element.is_plain
        for leaf in leaves
    ]
    blocks = []
    third_of_total = max(sum(prose_lengths), 1) / 3
    for idx, (text, element, link_density, line_breaks) in enumerate(leaves):
        features = _build_feature_names(
            element.parts,
            element.nearest,
            tag=element.tag,
            parent=element.parent.tag if element.parent else "",
            usual=element.tag == dominant_tag,
            words=min((text.count(" ") + 1).bit_length(), 7),
            breaks=line_breaks > 1,
            thirds=min(int(prose_lengths[idx] / third_of_total), 2),
            links=min(math.ceil(link_density * 3), 3),
            sentence=text[-1] in _SENTENCE_ENDS,
            copyright="©" in text,
            headline=(
                "none"
                if headline_idx is None
                else (idx > headline_idx) - (idx < headline_idx)
            ),
            densest=_relative_position(idx, element, densest),
            home=_relative_position(idx, element, article_container or densest),
        )
        blocks.append(LeafBlock(text, features))
    return blocks


def _read(page: str) -> tuple[str, list[_Element], list[_Leaf]]:
    """Parse a page into its title, its elements in start-tag order, and its leaves."""
    current = _Element("", None, frozenset(), 0, 0)
    title, elements, leaves, fragments, open_tags = "", [], [], [], Counter()
    pos, link_chars, link_parent = 0, 0, None

    def flush_leaf() -> None:
        nonlocal link_chars
        if text := _normalise_whitespace("".join(fragments)):
            leaves.append(
                _Leaf(
                    text,
                    current,
                    min(link_chars / len(text), 1),
                    fragments.count(_LINE_SEPARATOR),
                )
            )
        fragments.clear()
        link_chars = 0

    def open_element(tag: str, attributes: str) -> None:
        nonlocal current
        current = _Element(
            tag,
            current,
            _infer_sections(tag, attributes),
            current.depth + 1,
            len(leaves),
        )
        elements.append(current)
        open_tags[tag] += 1

    def close_element() -> str:
        nonlocal current, link_parent
        closed, current = current, current.parent
        closed.last = len(leaves)
        open_tags[closed.tag] -= 1
        link_parent = None if link_parent is closed else link_parent
        return closed.tag

    while match := _MARKUP_PATTERN.search(page, pos):
        start, end = match.span()
        if start > pos:
            fragments.append(_decode_entities(page[pos:start]))
            link_chars += len(fragments[-1].strip()) if link_parent else 0
        pos = end
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS or tag == "hr":
            if fragments:
                flush_leaf()
            if is_end_tag:
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag != "hr":
                while open_tags["p"] or current.tag in CLOSED_BY.get(tag, ()):
                    close_element()
                open_element(tag, attributes)
        elif open_tags[tag] or (not is_end_tag and _needs_own_block(tag, attributes)):
            flush_leaf()
            if not is_end_tag:
                open_element(tag, attributes)
            while is_end_tag and close_element() != tag:
                pass
        elif tag == "a":
            link_parent = (
                current if not is_end_tag and "href" in attributes.lower() else None
            )
        elif tag == "br":
            fragments.append(_LINE_SEPARATOR)
        elif tag in OPAQUE_TAGS and not is_end_tag and not attributes.endswith("/"):
            content_end, pos = _CLOSING_TAG_PATTERNS[tag].search(page, end).span()
            if tag == "title":
                title = title or _normalise_whitespace(
                    _decode_entities(page[end:content_end])
                )
    fragments.append(_decode_entities(page[pos:]))
    flush_leaf()
    while current:
        close_element()
    return title, elements, leaves


def _decode_entities(raw: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight are already out of range.
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", raw))
        if "&" in raw
        else raw
    )


def _normalise_whitespace(text: str) -> str:
    return " ".join(text.split())


@lru_cache(maxsize=4096)
def _infer_sections(tag: str, attributes: str) -> frozenset[str]:
    """Infer an element's section labels from its tag and attributes."""
    if tag == "body":
        return frozenset()
    tokens, sections = tag.split("-"), set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            tokens += map(str.lower, _NAME_TOKEN_PATTERN.findall(value))
        elif name.lower() == "hidden" or _HIDDEN_STYLE_PATTERN.search(value):
            sections.add("hidden")
    return frozenset(
        sections.union(
            _SECTION_BY_KEYWORD[token]
            for token in tokens
            if token in _SECTION_BY_KEYWORD
        )
    )


@lru_cache(maxsize=4096)
def _needs_own_block(tag: str, attributes: str) -> bool:
    """Return whether a non-block element needs separate blocks for the model to classify."""
    if tag in VOID_TAGS or tag in OPAQUE_TAGS or attributes.endswith("/"):
        return False
    sections = _infer_sections(tag, attributes)
    return bool(sections if "-" in tag else sections & {"advert", "hidden"})


def _find_headline(leaves: list[_Leaf], title: str) -> int | None:
    """Return the index of the block best matching the title, falling back to the first ``h1``."""

    def score_candidate(idx: int) -> tuple:
        text, element, link_density, _ = leaves[idx]
        is_heading = element.tag in ("h1", "h2")
        is_in_title = (is_heading or 2 * len(text) >= len(title)) and text in title
        is_candidate = (is_in_title or element.tag == "h1") and link_density < 0.5
        return is_candidate, len(text) * is_in_title, is_heading, -idx

    best_idx = max(range(len(leaves)), key=score_candidate)
    return best_idx if score_candidate(best_idx)[0] else None


def _propagate_sections(
    elements: list[_Element], leaves: list[_Leaf], headline_idx: int | None
) -> None:
    """Propagate section labels from ancestors to descendants, in place.

    An element wrapping the headline and most of the text is not treated as boilerplate, even if it
    is a ``form`` or has a class such as "with-sidebar".
    """
    offsets = [0, *accumulate(len(leaf.text) for leaf in leaves)]
    for element in elements:
        sections = element.named
        if (
            sections
            and headline_idx is not None
            and element.first <= headline_idx < element.last
        ):
            has_most_text = (
                2 * (offsets[element.last] - offsets[element.first]) > offsets[-1]
            )
            if "content" in sections or (has_most_text and "header" not in sections):
                sections &= {"content"}
        element.parts, element.nearest = (
            element.parent.parts | sections,
            sections or element.parent.nearest,
        )


def _find_densest_element(leaves: list[_Leaf]) -> tuple[_Element, str]:
    """Return the container and block tag with the most non-link text, favouring many blocks."""
    scores = Counter()
    for text, element, link_density, _ in leaves:
        container = (
            element.parent
            if element.last - element.first == 1 and element.parent
            else element
        )
        weight = 1 if element.is_plain else 0.01
        scores[container, element.tag] += weight * len(text) ** 0.7 * (1 - link_density)
    return max(scores, key=scores.get)


def _home_of(leaves: list[_Leaf], headline_idx: int | None) -> _Element | None:
    """Return the lowest common ancestor of the headline and the first prose block after it."""
    if headline_idx is None:
        return None
    prose_indices = (
        idx
        for idx, (text, element, link_density, _) in enumerate(
            leaves[headline_idx + 1 :], headline_idx + 1
        )
        if link_density < 0.5
        and element.is_plain
        and (text[-1] in _SENTENCE_ENDS or len(text) > 80)
    )
    first_prose_idx = next(prose_indices, headline_idx + 1)
    container = leaves[headline_idx].element
    while container.parent and container.last <= first_prose_idx:
        container = container.parent
    return container


def _relative_position(
    block_idx: int, element: _Element, container: _Element | None
) -> str | int:
    """Locate a block relative to ``container``: "before", "after" or its depth (capped at 3)."""
    if container is None:
        return "none"
    if not container.first <= block_idx < container.last:
        return "before" if block_idx < container.first else "after"
    return min(element.depth - container.depth, 3)


@lru_cache(maxsize=2**14)
def _build_feature_names(
    parts: frozenset[str], nearest: frozenset[str], **traits
) -> tuple[str, ...]:
    boilerplate = parts - {"content"}
    return (
        f"furniture={bool(boilerplate)},{bool(boilerplate & nearest)}",
        *(f"within={section}" for section in sorted(parts)),
        *(f"nearest={section}" for section in sorted(nearest)),
        *(f"{name}={value}" for name, value in traits.items()),
        *(
            f"{left},{right}={traits[left]},{traits[right]}"
            for left, right in _FEATURE_CROSSES
        ),
    )
