"""A lenient single-page HTML parser. This is the only extraction step that needs Python.

An end tag closes the nearest open element with the same name, along with its descendants. Nothing
else closes an element implicitly, so an unclosed cell contains the cells that follow it.
"""

import bisect
import itertools
import re
from collections import defaultdict
from collections.abc import Container, Iterator
from html import unescape

# Index of the synthetic root element, which spans the whole page.
ROOT = 0

# Elements that never have content. Comments, scripts and styles are tokenized with an empty name.
VOID_TAGS = {
    "",
    *"area base br col embed hr img input link meta param source track wbr".split(),
}

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        ([sS](?i:cript|tyle))(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?i:\1)\s*>|\Z)
      | (/?[a-zA-Z][^\s/>]*+)(?:>|({_ATTRIBUTES})(?:>|\Z))
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_UNQUOTED_LAST_VALUE = re.compile(r"""=\s*[^\s"']+\Z""")
_TEMPLATE = re.compile("<(?i:template)")


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def tokenize_html(html: str) -> tuple[list[str], list[str | None], list[str]]:
    """Return parallel lists of each tag's lowercase name, raw attributes and decoded trailing text.

    End tags keep their slash. The first entry represents the start of the page.
    """
    parts = [None, None, None, *_MARKUP.split(html)]
    names = [tag.lower() if tag else "" for tag in parts[1::4]]
    return (
        names,
        parts[2::4],
        [unescape(text) if "&" in text else text for text in parts[3::4]],
    )


def parse_attributes(raw: str | None) -> dict[str, str]:
    """Map lowercase attribute names to decoded values, keeping the last value for duplicates."""
    matches = _ATTRIBUTE.findall(raw or "")
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def is_self_closing(raw: str | None) -> bool:
    """Check whether a start tag's raw attributes end in a slash that is not part of a value."""
    return bool(raw) and raw[-1] == "/" and not _UNQUOTED_LAST_VALUE.search(raw)


class Page:
    """A parsed HTML page, stored as a flat sequence of tags and the text following each.

    An element is identified by the index of its start tag in `names` and `parents`.
    """

    def __init__(self, html: str):
        self.names, self._attributes, texts = tokenize_html(html)
        self.parents, self._ends = self._nesting()
        if "template" in self.names:
            for start in self.find(ROOT, {"template"}):
                end = self._ends[start]
                texts[start:end] = [""] * (end - start)
        # Normalize the page text once, so that each element's text is a slice of it.
        self._pieces = [
            " ".join(words) + " " if (words := text.split()) else "" for text in texts
        ]
        self._text = "".join(self._pieces)
        self._offsets = [0, *itertools.accumulate(map(len, self._pieces))]

    def _nesting(self) -> tuple[list[int], list[int]]:
        """Compute each element's parent and the index of the tag that closes it."""
        names, attributes = self.names, self._attributes
        parents = [ROOT] * len(names)
        ends = [len(names)] * len(names)
        current, open_counts = ROOT, defaultdict(int)
        for position, name in enumerate(names):
            if name in VOID_TAGS:
                continue
            if name[0] == "/":
                name, closed = name[1:], None
                while closed != name and open_counts[name]:
                    closed = names[current]
                    open_counts[closed] -= 1
                    ends[current], current = position, parents[current]
                continue
            parents[position], raw_attributes = current, attributes[position]
            if raw_attributes and is_self_closing(raw_attributes):
                ends[position] = position
            else:
                open_counts[name] += 1
                current = position
        return parents, ends

    def attribute(self, element: int, name: str) -> str:
        """Return the decoded value of an element's attribute, or an empty string if absent."""
        return parse_attributes(self._attributes[element]).get(name, "")

    def find(self, ancestor: int, tags: Container[str]) -> Iterator[int]:
        """Iterate over the descendants of `ancestor` whose name is in `tags`, in document order."""
        names = self.names
        return (
            i for i in range(ancestor + 1, self._ends[ancestor]) if names[i] in tags
        )

    def among(self, ancestor: int, elements: list[int]) -> range:
        """Return the index range of the descendants of `ancestor` in the sorted list `elements`."""
        end = bisect.bisect_left(elements, self._ends[ancestor])
        return range(bisect.bisect_right(elements, ancestor), end)

    def mentioning(self, elements: list[int], pattern: re.Pattern) -> list[int]:
        """Return the elements whose text has a match for `pattern`, which must not span spaces."""
        hits = [
            i for i, piece in enumerate(self._pieces) if piece and pattern.search(piece)
        ]
        hits.append(len(self._pieces))
        return [
            i for i in elements if hits[bisect.bisect_left(hits, i)] < self._ends[i]
        ]

    def text(self, element: int) -> str:
        """Return the element's whitespace-normalized visible text, treating each tag as a space."""
        return self._text[self._offsets[element] : self._offsets[self._ends[element]]][
            :-1
        ]

    def texts(self, ancestor: int, tags: Container[str]) -> Iterator[str]:
        """Iterate over the text of each element returned by `find`."""
        return map(self.text, self.find(ancestor, tags))


def extract_visible_text(html: str) -> str:
    """Return the page's visible text. Element nesting only matters for pages with templates."""
    if _TEMPLATE.search(html):
        return Page(html).text(ROOT)
    return _normalize_whitespace(unescape(_MARKUP.sub(" ", html)))
