"""Parse HTML into text blocks, each with its position in the DOM tree. Tolerates malformed markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Inline elements, void elements, and elements whose content is not readable text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Maps each element with an optional end tag to the start tags that close it. Any block-level element closes a <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A node of the DOM tree. ``box`` is its nearest block-level ancestor, or itself if it is block-level."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    depth: int = 0
    is_read: bool = True
    is_link: bool = False
    box: "Element | None" = None


class Block(NamedTuple):
    """A run of text between two block-level tags, with its innermost enclosing element."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, so parents precede their children."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace within each block."""
    builder, title, offset = _TreeBuilder(), "", 0
    for match in _MARKUP.finditer(source):
        if match.start() > offset:
            builder.add_text(source[offset : match.start()])
        offset = match.end()
        raw_tag, content, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and not title:
            title = " ".join(_decode_entities(content).split())
    builder.add_text(source[offset:])
    builder.end_block()
    return Page(title, builder.elements, builder.blocks)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits are already outside the Unicode range, and thousands would exceed Python's integer parsing limit.
    """
    return html.unescape(_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self._current = Element("body", {})
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open, self._runs = defaultdict(list), []

    def add_text(self, text: str) -> None:
        if self._current.is_read:
            self._runs.append((_decode_entities(text), self._current))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            while self._is_ended_by(tag):
                self._leave(self._current.box)
        elif tag == "a":
            self.close("a")
        if tag in VOID_TAGS or attribute_text[-2:] in ("/", " /", '"/', "'/"):
            return
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
        }
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"])
        )
        parent = self._current
        is_readable = parent.is_read and tag not in SKIPPED_TAGS and not is_hidden
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._current = Element(
            tag, attributes, parent, parent.depth + 1, is_readable, is_link
        )
        self._current.box = parent.box if tag in INLINE_TAGS else self._current
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def close(self, tag: str) -> None:
        """Close the matching element and its unclosed descendants. An unmatched end tag at most ends the text block."""
        element = self._open[tag][-1] if self._open[tag] else None
        if tag not in INLINE_TAGS:
            self.end_block()
        elif (
            element
            and element.box is not self._current.box
            and element.is_read
            and tag != "a"
        ):
            return
        if element:
            self._leave(element)

    def end_block(self) -> None:
        if not self._runs or not self._current.is_read:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            sizes = [
                (len(run.strip()), element)
                for run, element in runs
                if run and not run.isspace()
            ]
            link_density = sum(
                size for size, element in sizes if element.is_link
            ) / sum(size for size, _ in sizes)
            first, last = sizes[0][1], sizes[-1][1]
            self.blocks.append(
                Block(text, link_density, first if first is last else first.box)
            )

    def _is_ended_by(self, tag: str) -> bool:
        box = self._current.box
        if box.tag == "p":
            return (
                tag not in VOID_TAGS
                and tag not in SKIPPED_TAGS
                and self._current.is_read == box.is_read
            )
        return tag in IMPLICITLY_CLOSED_BY.get(box.tag, ())

    def _leave(self, element: Element) -> None:
        while self._current.depth >= element.depth:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
