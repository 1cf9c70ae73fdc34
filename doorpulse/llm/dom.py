"""Parse HTML pages into text blocks and a layout tree, and align pairs of layout trees."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# A layout tree node: (label, child layouts).
Layout = tuple[str, list]

# Elements that start a new text block: prose and list elements, plus structural containers.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption ul ol li dl dt dd".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside caption center details dialog div fieldset footer form header hgroup legend main menu
    nav section summary table tbody td tfoot th thead tr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# A class with one of these prefixes describes the element's content or neighbours, e.g. "has-sidebar".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# These are classified together with their siblings to avoid gaps in running text or table rows.
_MERGEABLE_TAGS = PROSE_TAGS | {"td", "th"}

# Layout size limits. Text beyond them is kept, but shares the node of its ancestor or siblings.
_MAX_DEPTH = 48
_MAX_SIMILAR_SIBLINGS = 8
_MAX_SIBLING_LABELS = 64


class Block(NamedTuple):
    """A block of non-boilerplate text. ``node`` is the preorder index of its layout node.

    When several containers share a node, ``part`` identifies the one that contains the text.
    """

    node: int
    text: str
    link_chars: int
    in_article: bool
    tag: str
    part: tuple[int, int] | None


@dataclass(eq=False)
class _Element:
    tag: str
    label: str = ""
    depth: int = 0
    landmark: str = ""
    is_furniture: bool = False
    parent: "_Element | None" = None
    children: list["_Element"] = field(default_factory=list)
    is_used: bool = False
    node: int = -1
    part: tuple[int, int] | None = None
    landmarks: frozenset[str] = frozenset()
    holds: frozenset[str] = frozenset()

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _OpenTag(NamedTuple):
    tag: str
    block: _Element
    in_link: bool
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    """Builds a tree of block elements only, recovering from missing and unmatched end tags as a browser would."""

    def __init__(self):
        super().__init__()
        self.root = _Element("body")
        self.texts: list[tuple[_Element, str, int]] = []
        self._open = [_OpenTag("body", self.root, False, False)]
        self._open_counts: Counter = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_unseen:
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = {name: (value or "").lower() for name, value in attrs}
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, block, in_link, is_hidden = self._open[-1]
        is_hidden |= (
            tag in INVISIBLE_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if tag in BLOCK_TAGS and not is_hidden:
            block = _add_child(block, tag, attr_map)
        self._open.append(
            _OpenTag(
                tag, block, in_link or (tag == "a" and "href" in attr_map), is_hidden
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_block()
        if not self._open_counts[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            if (
                self._open[depth].tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and not self._open[depth].is_unseen
            ):
                return
            depth -= 1
        if self._open[depth - 1].block is not self._open[-1].block:
            self.end_block()
        while len(self._open) > depth:
            self._open_counts[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.texts.append((self._open[-1].block, text, self._link_chars))
            _mark_used(self._open[-1].block)
        self._pending, self._link_chars = [], 0


def _add_child(parent: _Element, tag: str, attrs: dict[str, str]) -> _Element:
    names = [
        re.findall("[a-z]+", name)
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    ]
    role = attrs.get("role", "")
    landmark = next((kind for kind in ("article", "main") if kind in (tag, role)), "")
    hints = {
        word
        for words in names
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    } & BOILERPLATE_KEYWORDS
    hints |= {tag} & BOILERPLATE_TAGS | {role} & BOILERPLATE_ROLES
    if hints == {"header"} and parent.landmarks:
        hints = set()
    label = ".".join([tag, *sorted({"-".join(words) for words in names})])
    child = _Element(tag, label, parent.depth + 1, landmark, bool(hints), parent)
    child.landmarks = parent.landmarks | {landmark} if landmark else parent.landmarks
    parent.children.append(child)
    if landmark:
        _mark_used(child)
    # Ancestors of the main landmark are never boilerplate, and some frameworks wrap the whole page in a form.
    if landmark or tag == "h1":
        content_marker = landmark or tag
        for element in takewhile(
            lambda element: content_marker not in element.holds, child.lineage()
        ):
            element.holds |= {content_marker}
            element.is_furniture &= landmark != "main" and element.tag != "form"
    return child


def _mark_used(element: _Element) -> None:
    while element and not element.is_used:
        element.is_used, element = True, element.parent


def parse_page(html: str) -> tuple[Layout, list[Block]]:
    """Return the page's layout tree and its text blocks in document order.

    Paragraphs, list items and long runs of similar siblings share one node, so pages that differ only in text length
    have the same layout. If the page has an article landmark, or failing that a main one, only its blocks are returned.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    nodes: list[list[_Element]] = []
    layout = _merge_elements([builder.root], "", nodes)
    landmarks = {
        landmark
        for elements in nodes
        for element in elements
        for landmark in element.landmarks
    }
    content_region = min(landmarks, default=None)
    return layout, [
        Block(
            element.node,
            text,
            link_chars,
            bool(content_region),
            element.tag,
            element.part,
        )
        for element, text, link_chars in builder.texts
        if element.node >= 0
        and (not content_region or content_region in element.landmarks)
    ]


def _merge_elements(
    elements: list[_Element], label: str, nodes: list[list[_Element]]
) -> Layout:
    """Merge elements into one indexed layout node. Boilerplate is kept as an empty node to stabilise alignment."""
    elements = [element for element in elements if not element.is_furniture]
    is_at_max_depth = bool(elements) and elements[0].depth == _MAX_DEPTH
    for position, element in enumerate(elements):
        if is_at_max_depth:
            elements.extend(
                child
                for child in element.children
                if child.is_used and not child.is_furniture
            )
        element.node = len(nodes)
        if len(elements) > 1 and element.tag not in _MERGEABLE_TAGS:
            element.part = element.node, position
        elif element.parent:
            element.part = element.parent.part
    nodes.append(elements)
    if is_at_max_depth:
        return label, []
    children = [
        child for element in elements for child in element.children if child.is_used
    ]
    counts = Counter(child.label for child in children)
    groups: dict[tuple[str, int], list[_Element]] = {}
    for position, child in enumerate(children):
        if len(counts) > _MAX_SIBLING_LABELS:
            key = child.tag, -1
        else:
            should_merge = (
                child.tag in PROSE_TAGS
                or len(elements) > 1
                or counts[child.label] > _MAX_SIMILAR_SIBLINGS
            )
            key = child.label, -1 if should_merge else position
        groups.setdefault(key, []).append(child)
    return label, [
        _merge_elements(group, child_label, nodes)
        for (child_label, _), group in groups.items()
    ]


def match_trees(left: Layout, right: Layout) -> tuple[int, dict]:
    """Align two layouts using simple tree matching (Yang, 1991), preserving labels, parents and sibling order.

    Returns the maximum number of matched nodes and the alignment, which maps each matched child index in ``left`` to
    the corresponding index in ``right`` and the alignment of their children.
    """
    if left[0] != right[0]:
        return 0, {}
    matches = [
        [match_trees(left_child, right_child) for right_child in right[1]]
        for left_child in left[1]
    ]
    scores = [[0] * (len(right[1]) + 1) for _ in range(len(left[1]) + 1)]
    for row in reversed(range(len(left[1]))):
        for column in reversed(range(len(right[1]))):
            match_score = scores[row + 1][column + 1] + matches[row][column][0]
            scores[row][column] = max(
                match_score, scores[row + 1][column], scores[row][column + 1]
            )
    alignment, row, column = {}, 0, 0
    while scores[row][column]:
        n_matched, child_alignment = matches[row][column]
        if n_matched and scores[row][column] == scores[row + 1][column + 1] + n_matched:
            alignment[row] = column, child_alignment
            row, column = row + 1, column + 1
        elif scores[row][column] == scores[row + 1][column]:
            row += 1
        else:
            column += 1
    return scores[0][0] + 1, alignment


def compute_slot_paths(layout: Layout, seed: Layout) -> list[str]:
    """Return the path of the matching ``seed`` node for each node of ``layout``, in preorder.

    An unmatched node appends its label to its parent's path, so such nodes still align across pages.
    """

    def walk(node: Layout, alignment: dict, path: str) -> Iterator[str]:
        yield path
        unmatched_counts: Counter = Counter()
        for position, child in enumerate(node[1]):
            if position in alignment:
                seed_position, child_alignment = alignment[position]
                yield from walk(child, child_alignment, f"{path}/{seed_position}")
            else:
                unmatched_counts[child[0]] += 1
                yield from walk(
                    child, {}, f"{path}/{child[0]}[{unmatched_counts[child[0]]}]"
                )

    return list(walk(layout, match_trees(layout, seed)[1], ""))
