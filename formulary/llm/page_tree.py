"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import html
import re
from dataclasses import dataclass, field

# Block-level tags: text containers, layout containers, and all others that start a new block.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main center form table tbody tr td".split()
)
_BLOCK_TAGS = (
    TEXT_TAGS
    | LAYOUT_TAGS
    | set(
        "aside details dialog dl fieldset figure footer header hgroup hr menu nav ol tfoot th thead ul".split()
    )
)
# Void elements and document-level wrappers.
_SKIPPED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Elements whose text is not rendered as page content.
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" describe an element's state or topic, not its role in the page.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Numeric references this long are not valid characters, and int() rejects strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

MAX_NUMBERED_SIBLINGS = 8
MAX_KNOWN_TAGS = 50_000


class Tag:
    """A start or end tag, parsed from the text between its angle brackets."""

    def __init__(self, source: str) -> None:
        name_match = _NAME.match(source)
        self.name = name_match[1].lower()
        self.is_end = source.startswith("/")
        self.is_empty = source.endswith("/")
        attributes = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(source, name_match.end())
        }
        labels = _MODIFIER_CLASS.sub(
            "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        )
        self.words = frozenset(word.lower() for word in _WORD.findall(labels))
        self.presentation = " ".join([self.name, *sorted(self.words)])
        self.is_block = self.name in _BLOCK_TAGS
        self.is_main = "main" in (self.name, attributes.get("role"))
        self.is_content = (
            self.is_main
            or self.name == "article"
            or attributes.get("itemprop") == "articleBody"
        )
        self.is_furniture = self.name in _BOILERPLATE_TAGS
        self.suggests_furniture = self.name == "form" or not self.words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style", "")
        )
        self.is_unshown = self.name in _NON_RENDERED_TAGS or bool(is_hidden)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``step`` is its path segment, shared only by siblings with the same presentation."""

    tag: Tag
    parent: "Element | None"
    step: str
    style: dict[str, int] = field(default_factory=dict)
    """Number of children with each presentation, ordered by first occurrence."""
    n_characters: int = 0
    n_linked: int = 0


@dataclass
class Page:
    """A parsed page: its elements (root first) and ``(element, text)`` blocks, both in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    def branch_characters(self) -> dict[Element, int]:
        """Return the total character count of each element's subtree."""
        char_counts = {element: element.n_characters for element in self.elements}
        for element in self.elements[:0:-1]:
            char_counts[element.parent] += char_counts[element]
        return char_counts


class PageParser:
    """Lenient HTML parser that implicitly closes elements like a browser and caches parsed tags."""

    def __init__(self) -> None:
        self._known: dict[str, Tag] = {}
        self._root = Tag("body")

    def parse(self, markup: str | None) -> Page:
        """Parse HTML into a page tree, decoding character references and collapsing whitespace within blocks."""
        if len(self._known) > MAX_KNOWN_TAGS:
            self._known.clear()
        builder = _TreeBuilder(self._root)
        parts = _MARKUP.split(markup or "")
        builder.text(parts[0])
        for source, text in zip(parts[2::3], parts[3::3]):
            if source:
                tag = self._known.get(source) or self._known.setdefault(
                    source, Tag(source)
                )
                (builder.end if tag.is_end else builder.start)(tag)
            if text:
                builder.text(text)
        builder.end_block()
        return builder.page


class _TreeBuilder:
    def __init__(self, root: Tag) -> None:
        self.page = Page([Element(root, None, "")], [])
        # Stack of open tags: (tag name, element that receives its text, whether that text is hidden).
        self._open = [("", self.page.elements[0], False)]
        self._n_open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._in_link = False

    def start(self, tag: Tag) -> None:
        if tag.is_block:
            self.end_block()
            while (
                name := self._open[-1][1].tag.name
            ) == "p" or name in _IMPLIED_END_TAGS.get(tag.name, ()):
                self._close(name)
        elif tag.name == "br":
            self.text(" ")
        elif tag.name == "a":
            self._in_link = True
        if tag.name in _SKIPPED_TAGS or (tag.is_empty and not tag.is_block):
            return

        _, element, is_hidden = self._open[-1]
        if tag.is_block:
            position = element.style[tag.presentation] = (
                element.style.get(tag.presentation, 0) + 1
            )
            # Layout elements with no class, id or role keywords can only be distinguished by position.
            is_numbered = tag.name in LAYOUT_TAGS and not tag.words
            path_segment = (
                f"{tag.name} {min(position, MAX_NUMBERED_SIBLINGS)}"
                if is_numbered
                else tag.presentation
            )
            element = Element(tag, element, path_segment)
            self.page.elements.append(element)
        self._open.append((tag.name, element, is_hidden or tag.is_unshown))
        self._n_open[tag.name] = self._n_open.get(tag.name, 0) + 1

    def end(self, tag: Tag) -> None:
        if tag.is_block:
            self.end_block()
        elif tag.name == "a":
            self._in_link = False
        # An inline end tag must not close a visible block that is still open inside it.
        if self._n_open.get(tag.name) and (
            tag.is_block or self._open[-1][2] or self._open[-1][0] == tag.name
        ):
            self._close(tag.name)

    def text(self, text: str) -> None:
        _, element, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            if self._in_link:
                element.n_linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1][1]
                element.n_characters += len(text)
                self.page.blocks.append((element, text))
            self._pieces.clear()

    def _close(self, name: str) -> None:
        closed_name = None
        while closed_name != name:
            closed_name = self._open.pop()[0]
            self._n_open[closed_name] -= 1
            self._in_link &= closed_name != "a"
