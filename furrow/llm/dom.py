"""Parse the block-level structure of web pages into flat arrays and extract features for each node."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from furrow.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Maps each role to the markup that suggests it: (tag names, keywords in an id, class, role or label).
ROLE_HINTS = {
    "content": (
        "article main",
        "article main content post entry story body text prose",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc",
    ),
    "header": ("header", "header masthead topbar logo branding byline meta"),
    "footer": ("footer", "footer contentinfo colophon copyright legal foot"),
    "sidebar": (
        "aside",
        "sidebar aside side widget widgets complementary rail related recommended share social tags",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert modal popup banner disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement sponsor sponsored promo promotion adsbygoogle",
    ),
    "form": (
        "form button label select textarea",
        "form search login signup subscribe newsletter",
    ),
    "comments": (
        "",
        "comment comments discussion replies reply responses disqus feedback",
    ),
    "hidden": ("", "hidden"),
}
# Tags that start a block, grouped into the categories used as features.
BLOCK_KINDS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl menu",
    "li dt dd",
    "table thead tbody tfoot tr td th caption",
    "blockquote pre figure figcaption address details summary",
    "div section article main header footer nav aside center hgroup dialog body",
    "form fieldset legend button label select textarea",
)

_TAG_KIND = {tag: kind for kind, tags in enumerate(BLOCK_KINDS) for tag in tags.split()}
_TAG_ROLE = {
    tag: 1 << bit
    for bit, (tags, _) in enumerate(ROLE_HINTS.values())
    for tag in tags.split()
}
_WORD_ROLE = {
    word: 1 << bit
    for bit, (_, words) in enumerate(ROLE_HINTS.values())
    for word in words.split()
}
_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop", "aria-label")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")
_NON_RENDERED_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "video",
    "audio",
}
_FORM_CONTROL_TAGS = {"button", "label", "select", "textarea"}
_INLINE_CONTAINER_TAGS = {"span", "ins", "small"}
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}


class DomForest(NamedTuple):
    """The nodes of a batch of pages in document order: block elements, with the text between block tags as leaves.

    ``offsets`` holds the index of each page's first node, a root that is its own parent. The subtree of node ``i`` is
    ``i:ends[i]``. Elements have an empty ``texts`` entry, and text nodes inherit their parent's ``kinds`` entry.
    """

    offsets: np.ndarray
    texts: list[str]
    ends: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    roles: np.ndarray
    roles_above: np.ndarray
    regions: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray


class _Node(NamedTuple):
    """A DOM node. ``region`` is the index of the nearest ancestor-or-self with a role hint."""

    parent: int
    depth: int
    kind: int
    roles: int
    roles_above: int
    region: int
    link_chars: int
    tags: int


class _PageParser(HTMLParser):
    """An HTML parser that appends one page to a forest's lists, handling implied end tags as browsers do."""

    def __init__(self, nodes: list[_Node], texts: list[str], ends: list[int]) -> None:
        super().__init__()
        self._nodes = nodes
        self._texts = texts
        self._ends = ends
        self._open = [("", len(nodes))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._inline_tags = self._unshown_depth = 0
        self._unshown_tag, self._in_link = "", False
        self._append(
            _Node(len(nodes), 0, _TAG_KIND["body"], 0, 0, len(nodes), 0, 1), ""
        )

    def read(self, html: str) -> None:
        self.feed(_OVERLONG_REFERENCE.sub("&#0", html))
        self.close()
        self._end_text()
        while self._open:
            self._close_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown_depth:
            self._unshown_depth += tag == self._unshown_tag
        elif tag in _NON_RENDERED_TAGS:
            self._unshown_tag, self._unshown_depth = tag, 1
        elif tag in _TAG_KIND or self._acts_as_block(tag, attrs):
            self._end_text()
            ends_paragraph = tag in _TAG_KIND and tag not in _FORM_CONTROL_TAGS
            tags_to_close = (
                ["p", *_IMPLIED_END_TAGS.get(tag, "").split()] if ends_paragraph else []
            )
            while self._open[-1][0] in tags_to_close:
                self._close_last()
            self._add(
                _TAG_KIND.get(tag, _TAG_KIND["div"]),
                _role_bitmask(tag, attrs),
                "",
                0,
                1,
            )
            self._open.append((tag, len(self._nodes) - 1))
            self._open_tags[tag] += 1
        elif tag == "hr":
            self._end_text()
        else:
            self._inline_tags += 1
            if tag == "br":
                self._pieces.append(" ")
            elif tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown_depth:
            self._unshown_depth -= tag == self._unshown_tag
        elif tag == "a":
            self._in_link = False
        elif (tag in _TAG_KIND or self._open_tags[tag]) and tag != "body":
            self._end_text()
            while self._open_tags[tag] and self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown_depth:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _acts_as_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether an inline or custom element has a role hint and appears between blocks, not within text.

        An element nested in one with the same tag also counts, so that its end tag does not close the outer element.
        """
        if tag not in _INLINE_CONTAINER_TAGS and "-" not in tag:
            return False
        if self._open_tags[tag]:
            return True
        roles = (
            _role_bitmask(tag, attrs) & ~_WORD_ROLE["content"]
            if tag in _INLINE_CONTAINER_TAGS
            else _role_bitmask(tag, attrs)
        )
        is_in_container = self._nodes[self._open[-1][1]].kind == _TAG_KIND["div"]
        return bool(roles) and is_in_container and not any(map(str.strip, self._pieces))

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(
                self._nodes[self._open[-1][1]].kind,
                0,
                text,
                min(self._link_chars, len(text)),
                self._inline_tags,
            )
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0

    def _add(
        self, kind: int, roles: int, text: str, link_chars: int, n_tags: int
    ) -> None:
        parent_idx = self._open[-1][1]
        parent = self._nodes[parent_idx]
        region = len(self._nodes) if roles else parent.region
        ancestor_roles = parent.roles_above | parent.roles
        self._append(
            _Node(
                parent_idx,
                parent.depth + 1,
                kind,
                roles,
                ancestor_roles,
                region,
                link_chars,
                n_tags,
            ),
            text,
        )

    def _append(self, node: _Node, text: str) -> None:
        self._nodes.append(node)
        self._texts.append(text)
        self._ends.append(len(self._nodes))

    def _close_last(self) -> str:
        tag, node_idx = self._open.pop()
        self._open_tags[tag] -= 1
        self._ends[node_idx] = len(self._nodes)
        return tag


def _role_bitmask(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    """Return a bitmask of an element's role hints. A custom element's tag name is treated as a class name."""
    roles = _TAG_ROLE.get(tag, 0)
    for name, value in [("class", tag), *attributes] if "-" in tag else attributes:
        if name in _NAMING_ATTRIBUTES:
            for word in _NAME_WORDS.findall(value or ""):
                roles |= _WORD_ROLE.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value or "")):
            roles |= _WORD_ROLE["hidden"]
    return roles


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse full pages, even if malformed or deeply nested, decoding HTML entities and collapsing whitespace."""
    nodes, texts, ends, offsets = [], [], [], [0]
    for html in pages:
        _PageParser(nodes, texts, ends).read(html)
        offsets.append(len(nodes))
    columns = np.array(nodes, np.int64).reshape(-1, len(_Node._fields)).T
    return DomForest(np.array(offsets), texts, np.array(ends, np.int64), *columns)


def subtree_sums(forest: DomForest, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's subtree, including the node itself."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[forest.ends] - prefix_sums[:-1]


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
    n_nodes = len(forest.texts)
    parents = forest.parents
    regions = forest.regions
    roots = forest.offsets[offsets_to_row_indices(forest.offsets)]
    text_lengths = np.fromiter(map(len, forest.texts), np.int64, n_nodes)
    is_text = text_lengths > 0
    is_child = forest.depths > 0
    is_heading = is_text & (forest.kinds == _TAG_KIND["h1"])
    region_roles = forest.roles[regions]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[roots]

    def sum_siblings(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(parents, values * is_child, n_nodes)[parents]
            - values * is_child
        )

    chars = subtree_sums(forest, text_lengths)
    link_chars = subtree_sums(forest, forest.link_chars)
    n_blocks = subtree_sums(forest, is_text)
    has_heading = subtree_sums(forest, is_heading) > 0
    page_fraction = safe_divide(chars, chars[roots])
    link_density = safe_divide(link_chars, chars)
    content_fraction = safe_divide(
        subtree_sums(forest, text_lengths * (region_roles == _WORD_ROLE["content"])),
        chars,
    )
    is_boilerplate = (forest.roles > _WORD_ROLE["content"]) & ~has_heading
    n_opened = np.cumsum(is_boilerplate)
    n_closed = np.cumsum(np.bincount(forest.ends, is_boilerplate, n_nodes + 1))[:-1]
    n_siblings = sum_siblings(np.ones(n_nodes))

    subtree_features = [
        chars,
        n_blocks,
        page_fraction,
        link_density,
        content_fraction,
        has_heading,
        safe_divide(chars, subtree_sums(forest, forest.tags)),
        safe_divide(
            subtree_sums(forest, text_lengths * (forest.kinds == _TAG_KIND["p"])), chars
        ),
        safe_divide(
            subtree_sums(
                forest, text_lengths * (region_roles <= _WORD_ROLE["content"])
            ),
            chars,
        ),
    ]
    position_features = [
        is_text,
        forest.depths,
        n_opened - n_closed,
        sum_preceding(is_heading),
        safe_divide(sum_preceding(text_lengths), chars[roots]),
    ]
    context_features = [
        n_siblings,
        safe_divide(sum_siblings(chars), n_siblings),
        safe_divide(sum_siblings(link_chars), sum_siblings(chars)),
        safe_divide(sum_siblings(forest.kinds == _TAG_KIND["p"]), n_siblings),
        content_fraction[roots],
        has_heading[roots],
        *(
            values[context_nodes]
            for context_nodes in (parents, parents[parents], regions)
            for values in (page_fraction, link_density, has_heading)
        ),
    ]
    markup_features = [
        *(forest.kinds == kind for kind in range(len(BLOCK_KINDS))),
        *(
            roles >> bit & 1
            for roles in (region_roles, forest.roles_above)
            for bit in range(len(ROLE_HINTS))
        ),
        *(
            roles > _WORD_ROLE["content"]
            for roles in (forest.roles, region_roles, forest.roles_above)
        ),
    ]
    return np.array(
        [*subtree_features, *position_features, *context_features, *markup_features],
        np.float32,
    )
