"""A lenient HTML parser that builds an element tree and splits text into blocks at block-level tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Tag names, grouped as in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps a start tag to (sibling tags it implicitly closes, ancestor tags that limit the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""  # a tag with its attributes
    r"|<!(?=--).*?(?:--!?>|\Z)"  # a comment
    r"|<[!?/][^>]*+>?",  # a declaration
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A tree node. ``number`` is its index in the page, and ``parent`` is the index of its parent, which precedes it."""

    number: int
    tag: str
    parent: int
    attributes: dict[str, str] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """A run of text in the block-level element ``owner``, stored as (innermost element index, text) fragments."""

    owner: int
    pieces: list[tuple[int, str]] = field(default_factory=list)


class Page:
    """A parsed page with its ``elements`` (root at index 0) and text ``blocks``, both in document order.

    Scripts, styles and comments are discarded. Missing or unmatched end tags and any nesting depth are supported.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, "body", 0)]
        self.blocks = [Block(0)]
        self._open = [0]
        self._owners = [0]
        self._breaks = 0
        self._depths: dict[str, list[int]] = {}
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            is_end_tag = markup[1]
            tag = (markup[2] or "").lower()
            attributes = markup[3]
            pos = markup.end()
            if tag in ("", "html", "head", "body"):
                continue
            if tag == "br":
                self._line_break()
            elif is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_END:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(html, pos).end()
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if text:
            if "&" in text:
                # Truncate numeric references: int() rejects thousands of digits, and eight already exceed Unicode.
                text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self.blocks[-1].pieces.append((self._open[-1], text))
            self._breaks *= text.isspace()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and consecutive ones as a paragraph break."""
        self._text(" ")
        self._breaks += 1
        if self._breaks > 1:
            self._new_block()

    def _new_block(self) -> None:
        if not self.blocks[-1].pieces:
            self.blocks.pop()
        self.blocks.append(Block(self._owners[-1]))

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self.elements[self._open.pop()].tag].pop()
            self._owners.pop()
        if self._owners[-1] != self.blocks[-1].owner:
            self._new_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block_level = tag in _BLOCK_LEVEL_TAGS
        if is_block_level and self.elements[self._owners[-1]].tag in ("p", *HEADINGS):
            self._close_from(self._innermost([self.elements[self._owners[-1]].tag]))
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, parent_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close_from(sibling_depth if sibling_depth > parent_depth else 0)
        if tag not in _VOID_TAGS and (
            is_block_level or tag == "a" or not attributes.endswith("/")
        ):
            parsed_attrs = {
                name: "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes.lower())
            }
            element = Element(len(self.elements), tag, self._open[-1], parsed_attrs)
            self.elements.append(element)
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element.number)
            self._owners.append(element.number if is_block_level else self._owners[-1])
        if is_block_level:
            self._new_block()

    def _end(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else [tag])
        self._close_from(depth)
        if tag == "p":
            self._new_block()
