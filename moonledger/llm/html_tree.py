"""Parse HTML into a tree of block elements and text runs, annotated with content and boilerplate hints."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Keywords in tag names, classes, ids and roles that commonly identify page sections.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot
    footer form gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    recommended related search share sharing side sidebar signup social subscribe toolbar topbar widget
    widgets""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Eight digits are enough to detect a reference outside the Unicode range, and int() rejects thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class MarkupHint(IntEnum):
    """An element's role, inferred from its own markup. Content hints are ordered by specificity."""

    COMMENTS = -3
    BOILERPLATE = -2
    HEADER = -1
    NONE = 0
    CONTENT = 1
    MAIN = 2
    ARTICLE = 3


@dataclass
class Node:
    """A block element or a text run. The last four fields are aggregated over its descendants."""

    parent: int
    depth: int
    tag: str
    cue: MarkupHint = MarkupHint.NONE
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    best_mark: MarkupHint = MarkupHint.NONE


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first.

    Any string is accepted: unmatched end tags are ignored and open elements are closed at the end of the input.
    """
    builder, offset = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, offset):
        builder.add_text(html[offset : match.start()])
        closing_slash, tag, attributes = match.groups("")
        tag, offset = tag.lower(), match.end()
        if closing_slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}[\s/>]", re.I).search(html, offset)
            offset = (
                offset
                if attributes.endswith("/")
                else end_match.start() if end_match else len(html)
            )
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[offset:])
    return builder.finish()


class _TreeBuilder:
    """Builds the node tree using a stack of open blocks, links and hidden elements."""

    def __init__(self) -> None:
        self._nodes = [Node(parent=0, depth=0, tag="body")]
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        _, _, skip_text = self._open[-1]
        if text and not skip_text:
            self._run.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(self._run[-1]) if self._open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
            and tag in _IGNORED_TAGS
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (set(), False)
        )
        is_block = (
            tag in _BLOCK_TAGS
            or "-" in tag
            and _classify_element(tag, keywords) != MarkupHint.NONE
        )
        if is_block:
            self._end_run()
            while (
                current_tag := self._nodes[self._open[-1][1]].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        elif tag == "a" == self._open[-1][0]:
            self.close("a")

        _, block_index, skip_text = self._open[-1]
        skip_text = (
            skip_text
            or is_hidden
            or tag in _IGNORED_TAGS
            or not is_block
            and not _ADVERT_WORDS.isdisjoint(keywords)
        )
        if is_block:
            self._nodes.append(
                Node(
                    block_index,
                    self._nodes[block_index].depth + 1,
                    tag,
                    MarkupHint.NONE if skip_text else _classify_element(tag, keywords),
                )
            )
            block_index = len(self._nodes) - 1
        if is_block or skip_text or tag == "a":
            self._open.append((tag, block_index, skip_text))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.add_text(" " if tag in ("p", "br") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_run()
            closed_tag, _, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def finish(self) -> list[Node]:
        self._end_run()
        for node in self._nodes[:0:-1]:
            parent = self._nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.has_headline |= node.has_headline or node.tag == "h1"
            parent.best_mark = max(parent.best_mark, node.best_mark, node.cue)
        return self._nodes

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            _, block_index, _ = self._open[-1]
            depth = self._nodes[block_index].depth + 1
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    block_index,
                    depth,
                    TEXT_TAG,
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                )
            )
        self._run, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = {
        word.lower()
        for word in _NAME_PART_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    }
    if values.get("role") == "main":
        keywords.add("role=main")
    return keywords, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _classify_element(tag: str, keywords: set[str]) -> MarkupHint:
    # A heading's id is usually generated from its text, so it does not indicate the heading's role in the page.
    keywords = set() if tag in HEADING_TAGS else keywords.union(tag.split("-"))
    if not _COMMENT_WORDS.isdisjoint(keywords):
        return MarkupHint.COMMENTS
    if not _BOILERPLATE_WORDS.isdisjoint(keywords):
        return MarkupHint.BOILERPLATE
    if "header" in keywords:
        return MarkupHint.HEADER
    if tag == "article":
        return MarkupHint.ARTICLE
    if tag == "main" or "role=main" in keywords:
        return MarkupHint.MAIN
    return (
        MarkupHint.NONE if _CONTENT_WORDS.isdisjoint(keywords) else MarkupHint.CONTENT
    )


class Region(IntEnum):
    """A node's region from markup alone: on a page with no content hints, inside or outside content, or boilerplate."""

    UNMARKED = 0
    INSIDE = 1
    OUTSIDE = 2
    BOILERPLATE = 3


def marked_regions(nodes: list[Node]) -> list[Region]:
    """Assign a region to each node. Content is identified by the page's most specific hint outside boilerplate.

    If an article contains the headline, articles without one are treated as teasers or comments.
    """
    boilerplate_mask = _get_boilerplate_mask(nodes, wrappers=set())
    if (
        unmasked_hint := _get_strongest_hint(nodes, boilerplate_mask)
    ) < MarkupHint.MAIN:
        boilerplate_mask = _get_boilerplate_mask(
            nodes,
            {
                index
                for index, node in enumerate(nodes)
                if _wraps(node, nodes[0], unmasked_hint)
            },
        )
    strongest_hint = _get_strongest_hint(nodes, boilerplate_mask)
    has_main_article = any(
        node.cue == MarkupHint.ARTICLE and node.has_headline and not is_boilerplate
        for node, is_boilerplate in zip(nodes, boilerplate_mask)
    )

    regions = [Region.OUTSIDE if strongest_hint > MarkupHint.NONE else Region.UNMARKED]
    for node, is_boilerplate in zip(nodes[1:], boilerplate_mask[1:]):
        if is_boilerplate:
            regions.append(Region.BOILERPLATE)
        elif node.cue == strongest_hint > MarkupHint.NONE:
            regions.append(
                Region.INSIDE
                if node.has_headline or not has_main_article
                else Region.OUTSIDE
            )
        else:
            regions.append(regions[node.parent])
    return regions


def _get_strongest_hint(nodes: list[Node], boilerplate_mask: list[bool]) -> MarkupHint:
    return max(
        (
            node.cue
            for node, is_boilerplate in zip(nodes, boilerplate_mask)
            if node.chars and not is_boilerplate
        ),
        default=MarkupHint.NONE,
    )


def _wraps(node: Node, root: Node, unmasked_hint: MarkupHint) -> bool:
    """Return whether an element wraps the main content despite its own hint, e.g. a form around the whole page."""
    masks_stronger_hint = (
        node.best_mark > unmasked_hint
        and node.cue != MarkupHint.COMMENTS
        and 10 * node.chars > 9 * root.chars
    )
    return (
        masks_stronger_hint
        or node.has_headline
        and node.cue != MarkupHint.HEADER
        and 2 * node.chars > root.chars
    )


def _get_boilerplate_mask(nodes: list[Node], wrappers: set[int]) -> list[bool]:
    """Flag nodes in boilerplate subtrees, exempting ``wrappers`` and headers that contain the content's headline."""
    boilerplate_mask, in_content = [False], [False]
    for index, node in enumerate(nodes[1:], 1):
        is_exempt = (
            index in wrappers
            or node.cue == MarkupHint.HEADER
            and in_content[node.parent]
            and node.has_headline
        )
        boilerplate_mask.append(
            boilerplate_mask[node.parent]
            or node.cue < MarkupHint.NONE
            and not is_exempt
        )
        in_content.append(in_content[node.parent] or node.cue > MarkupHint.NONE)
    return boilerplate_mask
