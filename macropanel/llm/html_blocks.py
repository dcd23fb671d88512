"""Split HTML into leaf blocks (the text between block-level tags) and extract their features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text layout.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_TEXT_TAGS = frozenset(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre
    table tbody td tfoot th thead tr ul""".split()
)
_ANCESTOR_TAGS = frozenset(
    "article aside blockquote figure footer form header main nav ol section table ul".split()
)
_SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "p": _BLOCK_TAGS,
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tag names and `class`, `id` and `role` tokens that indicate main content or boilerplate.
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    form gdpr header hidden legal login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|privacy|rights reserved|subscribe|newsletter|sign in|log in|advertisement|sponsored"
    r"|comments?\b|reply|share this|read more"
)


@dataclass(eq=False)
class _Element:
    tag: str
    names: frozenset[str]
    parent: "_Element | None"
    # Subtree statistics: fraction of the page's text, leaf count, and whether it has the headline.
    share: float = 0.0
    n_leaves: int = 0
    has_headline: bool = False
    # Signals accumulated from this element and its ancestors, and the innermost classification:
    # "content", "furniture" (boilerplate) or "none".
    signals: frozenset[str] = frozenset()
    verdict: str = "none"
    # The nearest ancestor-or-self that groups blocks, and this element's page region.
    container: "_Element | None" = None
    place: str = "outside"


class Block(NamedTuple):
    """A leaf block. `continues` is true if it has the same container as the previous block."""

    text: str
    features: list[str]
    continues: bool


class _Leaf(NamedTuple):
    text: str
    link_share: float
    element: _Element


class _LeafParser(HTMLParser):
    """Tracks open block elements, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("root", frozenset(), None)]
        self.leaves: list[_Leaf] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._unseen: str | None = None
        self._in_link = False
        self._texts = []
        self._link_size = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            return
        if tag in _BLOCK_TAGS or self._stands_alone(tag, attrs):
            self.end_leaf()
            while tag in _CLOSED_BY.get(open_tag := self._open[-1].tag, ()):
                self._close(open_tag)
            element = _Element(
                tag, _names(attrs) if attrs else frozenset(), self._open[-1]
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self.end_leaf()
        elif tag in _SKIPPED_TAGS:
            self._unseen = tag

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            self._unseen = None if tag == self._unseen else self._unseen
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._open_tags[tag]:
            self.end_leaf()
            if self._open_tags[tag]:
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._texts.append(data)
            self._link_size += self._in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_leaf(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.leaves.append(
                _Leaf(text, min(1, self._link_size / len(text)), self._open[-1])
            )
        self._texts, self._link_size = [], 0

    def _stands_alone(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether an inline element is boilerplate between blocks, such as an advert."""
        if tag not in ("ins", "span") or self._open[-1].tag in _TEXT_TAGS:
            return False
        return not any(map(str.strip, self._texts)) and bool(
            _names(attrs) & _BOILERPLATE_NAMES
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1


def leaf_blocks(html: str | None) -> list[Block]:
    """Return all leaf blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _LeafParser()
    # Replace oversized numeric character references. Python rejects integer strings with thousands
    # of digits, and such values are not valid code points anyway.
    parser.feed(re.sub(r"&#\d{99,};?", "�", html or ""))
    # Avoid flushing a truncated trailing tag or comment as text.
    if not re.fullmatch(r"(?s)<!--.*|<[!/a-zA-Z][^>]*", parser.rawdata):
        parser.close()
    parser.end_leaf()
    leaves = parser.leaves
    if not leaves:
        return []
    headline_idx = _aggregate_element_stats(parser.elements, leaves)
    _propagate_signals(parser.elements)
    _mark_content_regions(parser.elements, leaves)
    content_elements = [
        leaf.element for leaf in leaves if leaf.element.verdict == "content"
    ]
    has_article = any("in:article" in element.signals for element in content_elements)

    blocks, prev_container = [], None
    for i, (text, link_density, element) in enumerate(leaves):
        region = element.container.place
        headline_side = (
            "none" if headline_idx is None else (i > headline_idx) - (i < headline_idx)
        )
        word_bin = min((text.count(" ") + 1).bit_length(), 7)
        link_bin = round(3 * link_density)
        features = [
            *element.signals,
            f"tag:{element.tag}:{region}",
            f"verdict:{element.verdict}:{bool(content_elements)}",
            f"article:{'in:article' in element.signals}:{has_article}",
            f"place:{region}:{element.verdict}",
            f"headline:{headline_side}:{region}",
            f"words:{word_bin}:{region}",
            f"links:{link_bin}:{region}",
            f"sentence:{text[-1] in '.!?。'}:{region}",
        ]
        if word_bin < 7 and _BOILERPLATE_PATTERN.search(text.lower()):
            features.append(f"furniture words:{region}")
        blocks.append(Block(text, features, element.container is prev_container))
        prev_container = element.container
    return blocks


def _names(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    attr_map = dict(attrs)
    labels = " ".join(attr_map.get(name) or "" for name in ("class", "id", "role"))
    if "hidden" in attr_map or re.search(
        r"display:\s*none", attr_map.get("style") or ""
    ):
        labels += " hidden"
    # Drop modifiers such as `has-sidebar`, which do not describe the element itself.
    filtered_labels = re.sub(r"\b(?:has|no|with)[-_]\S+", "", labels)
    return frozenset(
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_labels)
    )


def _aggregate_element_stats(
    elements: list[_Element], leaves: list[_Leaf]
) -> int | None:
    """Compute subtree statistics in place and return the index of the headline leaf, if any.

    The headline is the highest-ranking heading that is neither a link nor boilerplate. Parents
    must precede their children in `elements`.
    """
    total_chars = sum(len(leaf.text) for leaf in leaves)
    for text, _, element in leaves:
        element.share += len(text) / total_chars
        element.n_leaves += 1
    for element in reversed(elements[1:]):
        element.parent.share += element.share
        element.parent.n_leaves += element.n_leaves

    # Only an `h1` can prevent its ancestors from being classified as boilerplate.
    verdicts_by_tag = {tag: {elements[0]: "none"} for tag in ("h1", "h2")}
    for tag, verdicts in verdicts_by_tag.items():
        for element in elements[1:]:
            verdicts[element] = _classify_element(
                element, verdicts[element.parent], has_headline=tag == "h1"
            )
    headings = (
        (element.tag, verdict != "content", i)
        for i, (_, link_density, element) in enumerate(leaves)
        if element.tag in verdicts_by_tag and link_density <= 0.5
        if (verdict := verdicts_by_tag[element.tag][element]) != "furniture"
    )
    *_, headline_idx = min(headings, default=[None])
    element = None if headline_idx is None else leaves[headline_idx].element
    while element:
        element.has_headline, element = True, element.parent
    return headline_idx


def _classify_element(
    element: _Element, parent_verdict: str, has_headline: bool
) -> str:
    """Classify an element by its tag and attribute tokens.

    Page wrappers and article headers that contain the headline are not treated as boilerplate.
    """
    names = element.names | {element.tag}
    if element.tag in ("html", "body") or parent_verdict == "furniture":
        return parent_verdict
    if names.isdisjoint(_BOILERPLATE_NAMES):
        return parent_verdict if names.isdisjoint(_CONTENT_NAMES) else "content"
    is_wrapper = element.tag in ("div", "form") and element.share > 0.5
    return (
        parent_verdict
        if has_headline and (is_wrapper or parent_verdict == "content")
        else "furniture"
    )


def _propagate_signals(elements: list[_Element]) -> None:
    sibling_counts = Counter(
        (element.parent, element.tag, element.names) for element in elements
    )
    elements[0].container = elements[0]
    for element in elements[1:]:
        parent, tag = element.parent, element.tag
        element.verdict = _classify_element(
            element, parent.verdict, element.has_headline
        )
        # A `div` or `td` with one block is a paragraph; with more, it is a layout container.
        is_layout = (
            element.n_leaves > 1 if tag in ("div", "td") else tag not in _TEXT_TAGS
        )
        is_container = is_layout or element.verdict != parent.verdict
        element.container = element if is_container else parent.container

        own_signals = {f"in:{tag}"} if tag in _ANCESTOR_TAGS else set()
        if element.verdict == "furniture":
            own_signals.add("in:furniture")
        if (
            is_layout
            and not element.has_headline
            and sibling_counts[parent, tag, element.names] > 1
        ):
            own_signals.add(f"in:repeated {tag}")
        element.signals = parent.signals | own_signals


def _mark_content_regions(elements: list[_Element], leaves: list[_Leaf]) -> None:
    """Assign each element to a page region.

    `core` is the container with the most weighted non-link text, and `below` covers its
    descendants. `story` is the rest of the nearest enclosing element that is an article or
    contains the headline.
    """
    text_scores: Counter[_Element] = Counter()
    for text, link_density, element in leaves:
        weight = {"furniture": 0.01, "none": 1, "content": 10}[element.verdict]
        weight *= 4 if element.container.has_headline else 1
        text_scores[element.container] += len(text) * (1 - link_density) * weight
    core = story = text_scores.most_common(1)[0][0]
    while story and story.tag != "article" and not story.has_headline:
        story = story.parent
    if story:
        story.place = "story"
    core.place = "core"
    for element in elements[1:]:
        if element.place == "outside":
            element.place = "below" if element.parent is core else element.parent.place
