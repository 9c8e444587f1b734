"""Parse real-world HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main nav p pre search section summary table xmp".split()
    )
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea xmp iframe noembed noframes noscript".split()
)
_FOREIGN_TAGS = frozenset("svg math".split())
_SCOPE = CELL_TAGS | {"table", "caption", "template", "object"}
_TABLE_SCOPE = frozenset({"table", "template"})

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

# Deeper elements become siblings, as in browsers. This preserves their text and bounds recursion over the tree.
_MAX_DEPTH = 128

# Possessive quantifiers prevent backtracking, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


class Element:
    def __init__(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []


def parse_html(html: str) -> Element:
    """Parse a page and return its body element. Accepts any string and keeps all text outside tags and comments."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["attributes"])
        if tag in _RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            start = position
            position = _RAW_TEXT_END[tag].search(html, position).start()
            builder.text(html[start:position])
    builder.text(html[position:])
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(
                unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end_outermost({"p"}, _SCOPE)
        if tag in CELL_TAGS and (
            self.open[-1].tag == "table" or self.open[-1].tag in ROW_GROUP_TAGS
        ):
            self.start("tr")
        del self.open[_MAX_DEPTH:]

        attribute_matches = reversed(_ATTRIBUTE.findall(attributes))
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        self.open[-1].children.append(element)
        self.open.append(element)
        if tag in _VOID_TAGS or (
            attributes.endswith("/")
            and any(node.tag in _FOREIGN_TAGS for node in self.open)
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            scope = _TABLE_SCOPE
        else:
            scope = (
                _SCOPE
                if tag in BLOCK_TAGS or tag in ("object", "audio", "video", "canvas")
                else _SCOPE | BLOCK_TAGS
            )
        if depth := next(
            self._depths(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope), None
        ):
            del self.open[depth:]
        elif tag in ("p", "br"):
            self.open[-1].children.append(Element(tag))
        elif depth := next(self._depths({tag}, _SCOPE), None):
            # Misnested tags: closing an inline element from inside a descendant block leaves that block open.
            del self.open[depth]

    def _end_outermost(self, tags: set[str], scope: frozenset[str]) -> None:
        del self.open[min(self._depths(tags, scope), default=len(self.open)) :]

    def _depths(self, tags: set[str], scope: frozenset[str]) -> Iterator[int]:
        """Yield the stack depths of open elements in ``tags``, innermost first, up to the first ``scope`` boundary."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                yield depth
            if tag in scope:
                return
