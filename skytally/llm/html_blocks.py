"""Parse a web page into text blocks, each with the tag path from the root to its containing element.

Like a browser, the parser tolerates malformed HTML such as omitted end tags. It runs in linear time on any input.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level elements either contain prose or only group other elements. All other elements are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd td th pre blockquote caption figcaption summary".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form menu dialog address center details "
    "fieldset figure hgroup ul ol dl table thead tbody tfoot tr".split()
)
# Inline elements that have neither content nor an end tag.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|textarea|select|button|noscript|template|iframe|svg)(?=[\s/>])
        {_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=unseen)\s*+>|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAYBE_HIDDEN = re.compile("hidden|none", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Any number in an id is a serial number. In a class only long ones are; short ones matter, as in "col-8" and "col-4".
_ID_SERIAL = re.compile(r"\d+")
_CLASS_SERIAL = re.compile(r"\d{3,}")
# Python refuses to parse integers with thousands of digits, and numbers that long are not valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, shared by all `elements` with the same tag, `names` and parent path."""

    tag: str
    names: str
    parent: "TagPath | None"
    elements: int = 0
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents first, and its visible blocks in page order with whitespace collapsed."""
    parser = _BlockParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.path = TagPath("", "", None)
        self.paths, self.blocks = [self.path], []
        self.open_tags: Counter = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # The tag and nesting depth of the hidden inline element currently open in this block.
        self.hidden_tag, self.hidden_depth = "", 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if text and not self.hidden_depth:
            self.pieces.append(text)
            self.link_chars += len(text.strip()) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag in ("br", "hr"):
            self.end_block()
        elif tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            while self.path.tag == "p" or self.path.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.leave()
            self.enter(tag, _extract_element_names(attributes) if attributes else "")
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            self.start_inline(tag, attributes)

    def start_inline(self, tag: str, attributes: str) -> None:
        if self.hidden_depth:
            self.hidden_depth += tag == self.hidden_tag
        elif (
            _MAYBE_HIDDEN.search(attributes)
            and _extract_element_names(attributes) == "hidden"
        ):
            self.hidden_tag, self.hidden_depth = tag, 1

    def end(self, tag: str) -> None:
        if self.hidden_depth and tag == self.hidden_tag:
            self.hidden_depth -= 1
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self.end_block()
            while self.leave() != tag:
                pass
        elif tag in PROSE_TAGS:
            self.end_block()

    def enter(self, tag: str, names: str) -> None:
        if (tag, names) not in self.path.children:
            self.paths.append(TagPath(tag, names, self.path))
            self.path.children[tag, names] = self.paths[-1]
        self.path = self.path.children[tag, names]
        self.path.elements += 1
        self.open_tags[tag] += 1

    def leave(self) -> str:
        tag, self.path, self.in_link = self.path.tag, self.path.parent, False
        self.open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(self.path, text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars, self.hidden_depth = [], 0, 0


def _extract_element_names(attributes: str) -> str:
    """Return an element's class, id, role and itemprop without serial numbers, or ``hidden`` if it is not visible."""
    values = defaultdict(
        str,
        {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        },
    )
    if (
        "hidden" in values
        or values["aria-hidden"] == "true"
        or _INVISIBLE.search(values["style"].lower())
    ):
        return "hidden"
    names = (
        _CLASS_SERIAL.sub("", values["class"]),
        _ID_SERIAL.sub("", values["id"]),
        values["role"],
        values["itemprop"],
    )
    return _CAMEL_CASE_BOUNDARY.sub("-", " ".join(filter(None, names))).lower()
