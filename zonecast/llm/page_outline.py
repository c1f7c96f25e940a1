"""Parse an HTML page into nested containers and text blocks, and score each container."""

import itertools
import re
from collections import defaultdict
from dataclasses import dataclass

from zonecast.extraction.markup import (
    VOID_TAGS,
    is_self_closing,
    parse_attributes,
    tokenize_html,
)

_CONTAINER_TAGS = {*"article center div main section td".split()}
_HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | {
        *"address aside blockquote br caption dd details dialog dl dt fieldset figcaption".split(),
        *"figure footer form header hgroup hr li menu nav ol p pre summary table th tr ul".split(),
    }
)
# These tags all map to the root element, which exists even if the page omits them.
_ROOT_TAGS = {"html", "head", "body"}
# Open blocks that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {
    *"aside audio button canvas dialog footer iframe label menu nav noscript object".split(),
    *"select svg template textarea title video".split(),
}
_BOILERPLATE_ROLES = {
    *"alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
}
_BOILERPLATE_WORDS = {
    *"ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs".split(),
    *"comment commentlist comments consent cookie cookies copyright disclaimer discussion".split(),
    *"footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination".split(),
    *"paywall popup promo related replies reply respond responses share sharing sidebar".split(),
    *"signup social sponsor sponsored subscribe toolbar topbar widget".split(),
}
_CONTENT_WORDS = {*"article body content entry main post story text".split()}
# Classes such as 'has-sidebar' and 'tag-social' don't describe the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?:category|has|no|tag|with|without)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")

# Paths are truncated to this many innermost containers.
_MAX_PATH_DEPTH = 8
# Fraction of a container's text score that propagates to its parent container.
_INHERITED_SHARE = 0.6
# Link count and link density thresholds for classifying a list or container as a menu.
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8


@dataclass(eq=False)
class Element:
    """An HTML element and its content statistics. Only containers have a `path` and a `score`."""

    name: str
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    path: tuple[str, ...] = ()
    in_article: bool = False
    in_link: bool = False
    is_furniture: bool = False
    seems_furniture: bool = False
    holds_title: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    prose: float = 0.0
    prior: float = 1.0
    owns_title: bool = False

    @property
    def score(self) -> float:
        """Heuristic score for how likely the container is to be the page's main content."""
        return self.prose * self.prior * (2 if self.owns_title else 1)


def _build_element(name: str, raw_attributes: str | None, parent: Element) -> Element:
    element = Element(name, parent, parent.block, parent.container)
    element.in_article = parent.in_article or name == "article"
    element.in_link, element.n_links = parent.in_link or name == "a", int(name == "a")
    element.holds_title = name in ("h1", "main")
    element.is_furniture = name in _BOILERPLATE_TAGS
    labels, words = [], set()
    if raw_attributes:
        attributes = parse_attributes(raw_attributes)
        labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        labels = [label for label in labels if not _DESCRIPTIVE_CLASS.match(label)]
        words = {part.lower() for label in labels for part in _NAME_PART.findall(label)}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element.is_furniture |= (
            is_hidden or attributes.get("role") in _BOILERPLATE_ROLES
        )
    element.seems_furniture = name == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
    if name == "header" or "header" in words:
        is_content_header = element.in_article or parent.container.prior > 1
        element.is_furniture |= not is_content_header
    if name in _BLOCK_TAGS:
        element.block = element
    if name in _CONTAINER_TAGS:
        segment = ".".join(
            [name, *sorted({_NUMBER.sub("#", label) for label in labels})]
        )
        element.container, element.path = (
            element,
            (*parent.container.path, segment)[-_MAX_PATH_DEPTH:],
        )
        has_content_hint = name == "main" or not words.isdisjoint(_CONTENT_WORDS)
        element.prior = 2.0 if name == "article" else 1.5 if has_content_hint else 1.0
    return element


class PageOutline:
    """A parsed page with boilerplate removed. Missing end tags are tolerated, as in a browser."""

    def __init__(self, html: str):
        root = Element("body", path=("body",))
        root.block = root.container = root
        self._elements = [root]
        self._current = root
        self._open = defaultdict(list)
        # Text runs as (innermost element, block number, text) tuples.
        self._runs: list[tuple[Element, int, str]] = []
        block_number = 0
        for tag, raw_attributes, text in zip(*tokenize_html(html)):
            name = tag.removeprefix("/")
            if name != tag:
                self._leave(name)
            elif name not in _ROOT_TAGS:
                self._enter(name, raw_attributes)
            block_number += name in _BLOCK_TAGS
            if text:
                self._runs.append((self._current, block_number, text))
        self._drop_furniture()
        self._score()

    def _enter(self, name: str, raw_attributes: str | None) -> None:
        if name in _BLOCK_TAGS and name != "br":
            while (
                open_tag := self._current.block.name
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(name, ()):
                self._leave(open_tag)
        if name not in VOID_TAGS and not is_self_closing(raw_attributes):
            self._current = _build_element(name, raw_attributes, self._current)
            self._elements.append(self._current)
            self._open[name].append(self._current)

    def _leave(self, name: str) -> None:
        """Close the nearest open element with this tag. An inline end tag never closes a block."""
        open_elements = self._open[name]
        if open_elements and (
            name in _BLOCK_TAGS or open_elements[-1].block is self._current.block
        ):
            parent = open_elements[-1].parent
            while self._current is not parent:
                self._current = self._open[self._current.name].pop().parent

    def _drop_furniture(self) -> None:
        for element, _, text in self._runs:
            n_chars = len(text.strip())
            element.n_chars += n_chars
            element.n_link_chars += n_chars * element.in_link
        root, *descendants = self._elements
        for element in reversed(descendants):
            is_list_or_container = (
                element.name in ("ul", "ol") or element.container is element
            )
            if (
                is_list_or_container
                and element.n_links >= _MENU_LINKS
                and not element.holds_title
            ):
                element.is_furniture |= (
                    element.n_link_chars > _MENU_LINK_SHARE * element.n_chars
                )
            if not element.is_furniture:
                element.parent.n_chars += element.n_chars
                element.parent.n_link_chars += element.n_link_chars
                element.parent.n_links += element.n_links
                element.parent.holds_title |= element.holds_title
        for element in descendants:
            is_page_wrapper = element.holds_title and 2 * element.n_chars > root.n_chars
            is_likely_boilerplate = element.seems_furniture and not is_page_wrapper
            element.is_furniture |= is_likely_boilerplate or element.parent.is_furniture
        self._runs = [run for run in self._runs if not run[0].is_furniture]

    def _score(self) -> None:
        for element, _, text in self._runs:
            element.container.prose += len(text.strip()) * (
                0.1 if element.in_link else 1
            )
            element.container.owns_title |= element.block.name == "h1"
        for element in reversed(self._elements[1:]):
            if element.container is element:
                parent_container = element.parent.container
                # Propagate the full score within an article, so that its sections stay together
                # even when their lengths are uneven.
                parent_container.prose += element.prose * (
                    1 if parent_container.in_article else _INHERITED_SHARE
                )
                parent_container.owns_title |= (
                    element.owns_title and parent_container.in_article
                )

    def containers(self) -> dict[str, Element]:
        """Return the highest-scoring non-empty container per path, ordered by descending score."""
        ranked = {}
        non_empty = (element for element in self._elements if element.prose)
        for element in sorted(non_empty, key=lambda element: -element.score):
            ranked.setdefault(">".join(element.path), element)
        return ranked

    def text(self, container: Element) -> str:
        """Return the container's text, one block per line, with whitespace collapsed in each."""
        subtree = {container}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        runs = (run for run in self._runs if run[0] in subtree)
        blocks = itertools.groupby(runs, key=lambda run: run[1])
        lines = (
            " ".join("".join(run[2] for run in block).split()) for _, block in blocks
        )
        return "\n".join(filter(None, lines))
