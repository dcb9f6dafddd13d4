"""Parse HTML pages into block-level DOM trees and compute per-node features.

Inline elements are merged into the surrounding text. The resulting trees contain block elements
and, as leaves, the text runs between block boundaries.
"""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

Kind = IntEnum(
    "Kind", "TEXT PARAGRAPH HEADLINE HEADING LIST ITEM CELL INSET BOX", start=0
)

_BLOCK_TAGS = {
    Kind.PARAGRAPH: "p",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.LIST: "dl menu ol table tbody tfoot thead tr ul",
    Kind.ITEM: "dd dt li",
    Kind.CELL: "caption td th",
    Kind.INSET: "blockquote figcaption figure pre summary",
    Kind.BOX: "address article aside body center details dialog div fieldset footer form header "
    "hgroup legend main nav section",
}
_TAG_TO_KIND = {
    tag: int(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set("button input select textarea".split())
_MEDIA_TAGS = set("audio canvas iframe svg video".split())
_NON_CONTENT_TAGS = (
    _CONTROL_TAGS | _MEDIA_TAGS | set("noscript script style template title".split())
)

# Keywords in tag names, classes, ids and roles that hint at an element's purpose.
# Each group maps to one bit of the hint mask.
HINT_KEYWORDS = {
    "main": "article content entry main post prose story",
    "header": "banner header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal newsletter notice overlay "
    "popup share signup social subscribe",
    "comment": "comment commentlist comments discussion replies reply respond responses thread",
    "form": "form login search",
}
_KEYWORD_TO_HINT_BIT = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
MAIN = _KEYWORD_TO_HINT_BIT["main"]
HEADER = _KEYWORD_TO_HINT_BIT["header"]

# Pages often hide these elements until their scripts have run, so their hidden state is ignored.
_ALWAYS_VISIBLE_TAGS = {"html", "body"}
_HINT_ATTRIBUTES = {"class", "id", "role", "aria-label", "itemprop"}
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_TOPIC_CLASS = re.compile(r"(?<!\S)(?:category|tag|topic)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    parent: int
    depth: int
    kind: int
    hints: int
    is_article: bool = False
    chars: int = 0
    link_chars: int = 0
    inline_tags: int = 0
    is_anchor: bool = False


class _OpenElement(NamedTuple):
    """A parser stack entry: the block that owns the element's text and the state it inherits."""

    tag: str
    block: int
    block_tag: str
    linked: bool = False
    hints: int = 0
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a forest, tolerating unclosed tags and unmatched end tags."""

    def __init__(self, nodes: list[Node], texts: dict[int, str], controls: list[int]):
        super().__init__()
        self._nodes = nodes
        self._texts = texts
        self._controls = controls
        self._open = [_OpenElement("", len(nodes), "")]
        self._n_open = Counter()
        self._run: list[tuple[str, _OpenElement]] = []
        self._inline_tags = 0
        nodes.append(Node(len(nodes), 0, Kind.BOX, 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROL_TAGS:
            self._controls.append(self._open[-1].block)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_run()
            return
        hints, hidden = _read_attributes(tag, attrs)
        if tag in _TAG_TO_KIND:
            self._close_implied(tag)
        parent = self._open[-1]
        if hidden or parent.unseen or tag in _NON_CONTENT_TAGS:
            element = _OpenElement(tag, parent.block, tag, unseen=True)
        elif tag in _TAG_TO_KIND:
            self._end_run()
            element = _OpenElement(tag, len(self._nodes), tag, parent.linked)
            depth = self._nodes[parent.block].depth + 1
            hints |= parent.hints
            node = Node(parent.block, depth, _TAG_TO_KIND[tag], hints, tag == "article")
            self._nodes.append(
                node._replace(is_anchor=True) if _is_anchor(tag, attrs) else node
            )
        else:
            in_link = parent.linked or (
                tag == "a" and any(name == "href" for name, _ in attrs)
            )
            hints = 0 if tag == "html" else hints | parent.hints
            element = _OpenElement(tag, parent.block, parent.block_tag, in_link, hints)
            self._inline_tags += 1
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._n_open[tag] and not self._open[-1].unseen:
            self._end_run()
        while self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.block != self._open[-1].block:
                self._end_run()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_run()

    def _close_implied(self, tag: str) -> None:
        """Close any open paragraph, and the previous item, cell or row when a new one starts."""
        closes = {
            "li": ["li"],
            "dd": ["dd", "dt"],
            "td": ["td", "th"],
            "tr": ["td", "th", "tr"],
        }
        for end_tag in ["p", *closes.get({"dt": "dd", "th": "td"}.get(tag, tag), [])]:
            if self._open[-1].block_tag == end_tag:
                self.handle_endtag(end_tag)

    def _end_run(self) -> None:
        run, n_tags, self._run, self._inline_tags = self._run, self._inline_tags, [], 0
        if run and (text := " ".join("".join(data for data, _ in run).split())):
            block, hints = run[0][1].block, -1
            for data, element in run:
                hints &= -1 if data.isspace() else element.hints
            link_chars = min(
                len(text), sum(len(data) for data, element in run if element.linked)
            )
            depth = self._nodes[block].depth + 1
            self._texts[len(self._nodes)] = text
            self._nodes.append(
                Node(block, depth, 0, hints, False, len(text), link_chars, n_tags)
            )


def _read_attributes(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's hint mask and whether it is hidden.

    Heading ids are ignored because they only repeat the heading text. Likewise, a post's classes
    such as ``tag-social`` only name its topics.
    """
    names, hidden = tag, False
    for name, value in attrs:
        if name in _HINT_ATTRIBUTES and not (name == "id" and tag[-1].isdigit()):
            names += f" {value or ''}"
        hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE.search(value or ""))
        )
    hints = (
        _parse_hint_mask(names) if names != tag else _KEYWORD_TO_HINT_BIT.get(tag, 0)
    )
    if hints > MAIN and _parse_hint_mask(_TOPIC_CLASS.sub("", names)) == MAIN:
        hints = MAIN
    return hints, hidden and tag not in _ALWAYS_VISIBLE_TAGS


def _parse_hint_mask(names: str) -> int:
    return sum(
        {
            _KEYWORD_TO_HINT_BIT.get(word.lower(), 0)
            for word in _NAME_PART.findall(names)
        }
    )


def _is_anchor(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Check for a section with no hints outside its id, which may just be a slug of its topic."""
    if tag != "section" or "comment" in (dict(attrs).get("id") or "").lower():
        return False
    return not _read_attributes(tag, [attr for attr in attrs if attr[0] != "id"])[0]


class Forest:
    """DOM trees for a batch of pages, stored as one array per :class:`Node` field in page order."""

    def __init__(self, pages: list[str]):
        nodes = []
        controls = []
        self.texts = {}
        self.roots = []
        for html in pages:
            self.roots.append(len(nodes))
            builder = _TreeBuilder(nodes, self.texts, controls)
            # Browsers treat marked sections as comments, but HTMLParser may reject them.
            builder.feed(html.replace("<![", "<! ["))
            builder.close()
        self.node = Node(*np.array(nodes, np.int64).T)
        self.index = np.arange(len(nodes))
        self.page = np.searchsorted(self.roots, self.index, "right") - 1
        self.controls = np.bincount(np.array(controls, np.int64), minlength=len(nodes))
        by_depth = np.argsort(self.node.depth, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.node.depth[by_depth])) + 1
        )
        self.chapters = self._chapters()
        self.node.hints[self.chapters] = 0

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(totals, self.node.parent[level], totals[level])
        return totals

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.index, self.node.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def features(self) -> np.ndarray:
        """Build one feature row per node from its type, subtree density, siblings and ancestors."""
        node = self.node
        index = self.index
        n = len(self.index)
        root = np.array(self.roots)[self.page]
        parent = node.parent
        is_text = node.kind == Kind.TEXT
        is_boilerplate = node.hints > MAIN
        is_main = node.hints == MAIN
        chars = self.total(node.chars)
        blocks = self.total(is_text)
        link_chars = self.total(node.link_chars)
        controls = self.total(self.controls)
        link_density = link_chars / (chars + 1)
        text_share = chars / (chars[root] + 1)
        in_main = is_main[self.nearest(is_main)]
        is_headline = (node.kind == Kind.HEADLINE) & ((link_density < 0.5) | in_main)
        has_headline = self.total(is_headline) > 0
        has_main = self.total(is_main) > 0
        headlines_before = np.cumsum(is_headline)
        n_siblings = np.bincount(parent, minlength=n)[parent]
        similar = np.unique_all(
            (parent << 4 | node.kind) << 16 | np.minimum(blocks, 99).astype(int)
        )
        similar = similar.counts[similar.inverse_indices]

        # A table cell with several blocks is used for layout, so it also counts as a box
        # (container). A box's prose is its own non-link text; the page's core is the box with
        # the most prose.
        is_box = (node.kind == Kind.BOX) | (node.kind == Kind.CELL) & (blocks > 1)
        is_comment_like = (
            (similar > 1) & (blocks > 1) & (self.total(node.kind == Kind.HEADING) == 0)
        )
        box = self.nearest(
            is_box
            & ~self._wrappers((link_density < 0.5) & (controls == 0) & ~is_comment_like)
        )
        prose_chars = np.bincount(box, node.chars - node.link_chars, n)
        prose_share = (
            prose_chars
            / np.maximum(np.maximum.reduceat(prose_chars, self.roots), 1)[self.page]
        )
        has_core = self.total(prose_share == 1) > 0
        boilerplate = self.nearest(is_boilerplate)
        main = self.nearest(is_main)
        headline_ancestor = self.nearest(has_headline)
        core_ancestor = self.nearest(has_core)

        element_kind = np.where(is_text, node.kind[parent], node.kind)
        # Paragraphs and headings directly under a box belong with its prose, even if they're links.
        in_flow = np.isin(element_kind, [Kind.PARAGRAPH, Kind.HEADLINE, Kind.HEADING])
        in_flow &= node.depth - is_text == node.depth[box] + 1
        columns = [
            is_text,
            *(element_kind == kind for kind in Kind),
            *(node.hints >> bit & 1 for bit in range(len(HINT_KEYWORDS))),
            # Subtree features.
            chars,
            blocks,
            link_density,
            text_share,
            controls,
            chars / self.total(node.inline_tags + 1),
            has_headline,
            has_main,
            has_core,
            # Position within the page and among siblings.
            node.depth,
            n_siblings,
            similar,
            chars / (chars[parent] + 1),
            (link_chars[parent] - link_chars) / (chars[parent] - chars + 1),
            headlines_before > headlines_before[root],
            has_headline[root],
            has_main[root],
            # Features of the enclosing box and the nearest informative ancestors.
            *(
                value[box]
                for value in (
                    prose_share,
                    link_density,
                    blocks,
                    controls,
                    similar,
                    has_headline,
                )
            ),
            *(
                node.depth[box] - node.depth[box[idx]]
                for idx in (headline_ancestor, core_ancestor)
            ),
            has_core[headline_ancestor],
            has_headline[core_ancestor],
            has_main[box] & ~is_main[box],
            is_boilerplate[boilerplate] & (boilerplate > main),
            node.hints[boilerplate] & ~MAIN == HEADER,
            self.chapters[box] & (boilerplate <= main),
            in_flow,
            in_flow & in_main & (boilerplate <= main) & (link_density[box] < 0.5),
        ]
        for mask, ancestor in (is_boilerplate, boilerplate), (is_main, main):
            node_features = (
                text_share,
                link_density,
                has_headline,
                has_core,
                node.is_article,
            )
            distance = node.depth[box] - node.depth[ancestor]
            ancestor_features = distance, *(
                column[ancestor] for column in node_features
            )
            columns += [
                np.where(mask[ancestor], column, -1) for column in ancestor_features
            ]
        return np.array(columns, np.float32).T

    def _wrappers(self, is_plain: np.ndarray) -> np.ndarray:
        """Flag ``is_plain`` boxes without hints that only lay out the enclosing box's text.

        This covers all such boxes inside an article element and, anywhere on the page, those that
        only wrap tables, code or figures.
        """
        node = self.node
        boilerplate = self.nearest(node.hints > MAIN)
        article = self.nearest(node.is_article > 0)
        in_article = (node.is_article[article] > 0) & (boilerplate < article)
        is_body_text = ~np.isin(node.kind[node.parent], [Kind.CELL, Kind.INSET])
        only_insets = self.total(node.chars * is_body_text) == 0
        return is_plain & (node.hints == 0) & (in_article | only_insets)

    def _chapters(self) -> np.ndarray:
        """Flag main-content sections made of a heading and prose, despite hints in their id."""
        node, n = self.node, len(self.index)
        if not (candidates := (node.is_anchor > 0) & (node.hints != MAIN)).any():
            return candidates
        is_main = node.hints == MAIN
        box = self.nearest(node.kind == Kind.BOX)
        prose_chars = np.bincount(box, node.chars - node.link_chars, n)
        has_heading = np.bincount(node.parent, node.kind == Kind.HEADING, n) > 0
        is_plain = (2 * prose_chars > self.total(node.chars)) & (
            self.total(self.controls) == 0
        )
        # A section next to an article element is just as likely to be an ad or a list of teasers.
        main = self.nearest(is_main)
        in_main = is_main[main] & (self.total(node.is_article) == node.is_article)[main]
        return candidates & has_heading & is_plain & in_main
