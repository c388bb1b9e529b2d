"""Lenient HTML parser for finding elements and their text; the only per-row Python in the package.

Spark's XPath functions require well-formed XML, but stored pages can have unclosed tags, be
truncated, or contain markup-like text in scripts and comments.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from formulary.functions.text import WHITE_SPACE

# HTML void elements, which cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>
           | [a-z].*
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def _decoded(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return text


@dataclass(frozen=True)
class Element:
    """A selector for HTML elements.

    Attributes:
        tag: the tag name, or None to match any tag.
        attribute: the attribute to compare against ``value``.
        match: the match mode: ``equals``, ``word`` (whitespace-separated token) or ``contains``.
        inside: a selector for a required ancestor.
        otherwise: a fallback selector, used if this one has no match.
    """

    tag: str | None = None
    attribute: str | None = None
    value: str = ""
    match: str = "equals"
    inside: "Element | None" = None
    otherwise: "Element | None" = None

    def accepts(self, attribute_value: str) -> bool:
        """Return whether an attribute value matches this selector."""
        if self.match == "equals":
            return attribute_value == self.value
        return self.value in (
            attribute_value.split() if self.match == "word" else attribute_value
        )


class Page:
    """A parsed HTML page with elements indexed in document order; index 0 is the document root."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self._texts = parts[::5]
        self._tags = [""]
        self._attributes = [""]
        self._first_text = [0]
        self._ends: dict[int, tuple[int, int]] = {}
        open_nodes, open_counts = [], Counter()
        for n_texts, (closing, tag, attributes) in enumerate(
            zip(parts[2::5], parts[3::5], parts[4::5]), 1
        ):
            if tag is None:
                continue
            tag = tag.lower()
            if not closing:
                open_nodes.append(len(self._tags))
                open_counts[tag] += 1
                self._tags.append(tag)
                self._attributes.append(attributes)
                self._first_text.append(n_texts)
                closing = (
                    tag in VOID_TAGS
                    or attributes == "/"
                    or attributes.endswith((" /", '"/', "'/"))
                )
            while closing and open_counts[tag]:
                node = open_nodes.pop()
                open_counts[self._tags[node]] -= 1
                self._ends[node] = (len(self._tags), n_texts)
                closing = self._tags[node] != tag
        self._ends.update(
            dict.fromkeys([0, *open_nodes], (len(self._tags), len(self._texts)))
        )

    def find_all(self, parent: int, selector: Element) -> Iterator[int]:
        """Yield the descendants of ``parent`` that match the selector, in document order."""
        scan_end = 0
        for ancestor in (
            self.find_all(parent, selector.inside) if selector.inside else [parent]
        ):
            for node in range(max(ancestor + 1, scan_end), self._ends[ancestor][0]):
                raw_attrs = self._attributes[node]
                if (
                    selector.value in raw_attrs or "&" in raw_attrs
                ) and selector.tag in (None, self._tags[node]):
                    if selector.attribute is None or selector.accepts(
                        self.attribute(node, selector.attribute)
                    ):
                        yield node
            scan_end = max(scan_end, self._ends[ancestor][0])

    def find(self, parent: int, *path: Element) -> int | None:
        """Resolve a selector path, taking the first matching descendant at each step."""
        if not path:
            return parent
        node = next(self.find_all(parent, path[0]), None)
        if node is not None:
            return self.find(node, *path[1:])
        return (
            self.find(parent, path[0].otherwise, *path[1:])
            if path[0].otherwise
            else None
        )

    def attribute(self, node: int, name: str) -> str:
        """Return an attribute's decoded value, or an empty string if it is missing."""
        values = (
            "".join(value)
            for key, *value in _ATTRIBUTE.findall(self._attributes[node])
            if key.lower() == name
        )
        return _decoded(next(values, ""))

    def text(self, node: int, separator: str | None) -> str:
        """Join an element's stripped, non-empty text nodes with ``separator``.

        If ``separator`` is None, concatenate the text nodes without stripping them.
        """
        texts = map(_decoded, self._texts[self._first_text[node] : self._ends[node][1]])
        if separator is None:
            return "".join(texts)
        return separator.join(filter(None, (text.strip(WHITE_SPACE) for text in texts)))
