"""A lenient HTML parser that builds an element tree and infers omitted tags.

It implements the rules of the HTML standard that affect text visibility and position. Any input
parses to a tree, in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
SECTIONS = tags("tbody tfoot thead")
# Block-level elements, which start a new line and implicitly close an open paragraph.
BLOCKS = (
    HEADINGS
    | LISTS
    | tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p plaintext pre search "
        "section summary table xmp"
    )
)
_VOID = tags("area base br col embed hr img input link meta param source track wbr")
_FOREIGN = tags("math svg")
_TABLE_FRAME = SECTIONS | tags("table tr")
_TABLE_PARTS = SECTIONS | CELLS | tags("caption tr")
# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE = CELLS | tags("caption object table template")
# Maps a start tag to the elements it implicitly closes and the boundaries that limit the search.
_IMPLIED_END_TAGS = {
    "a": (tags("a"), _SCOPE | BLOCKS),
    "button": (tags("button"), _SCOPE),
    "dd": (tags("dd dt"), _SCOPE | tags("dl")),
    "dt": (tags("dd dt"), _SCOPE | tags("dl")),
    "li": (tags("li"), _SCOPE | LISTS),
    "optgroup": (tags("optgroup option"), _SCOPE | tags("select")),
    "option": (tags("option"), _SCOPE | tags("select")),
    "rp": (tags("rp rt"), _SCOPE | tags("ruby")),
    "rt": (tags("rp rt"), _SCOPE | tags("ruby")),
}
# Maps each raw text element to the pattern that terminates its content.
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in tags("iframe noembed noframes noscript script style textarea title xmp")
} | {"plaintext": re.compile(r"\Z")}

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass(slots=True, eq=False)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


# Stack placeholder for an element that was closed while its descendants are still open.
_CLOSED_SENTINEL = Element("")


def parse_html(html: str) -> Element:
    """Parse a page and return its body. Head content is merged in, since it is never visible."""
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(unescape_text(html[position : markup.start()]))
        position = markup.end()
        closing_slash, name, attributes = markup.groups("")
        name = name.lower()
        if closing_slash:
            builder.end(name)
        elif name and builder.start(name, attributes) and name in _RAW_TEXT_END:
            end = _RAW_TEXT_END[name].search(html, position).start()
            content, position = html[position:end], end
            builder.text(unescape_text(content) if name == "textarea" else content)
    builder.text(unescape_text(html[position:]))
    return builder.body


def unescape_text(text: str) -> str:
    """Decode character references, including numeric ones beyond Python's int digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)


def _attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): "".join(values) for name, *values in matches}


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body")
        self._open = [self.body]
        # Positions in ``_open`` indexed by tag name, so that lookups never scan the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text and not (self._open[-1].name in _TABLE_FRAME and text.isspace()):
            self._insert(text)

    def start(self, name: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if name in ("html", "head", "body", "colgroup"):
            return False
        if name in _TABLE_PARTS and not self._make_room_in_table(name):
            return False
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in BLOCKS:
            self._close({"p"}, _SCOPE)
        if name in HEADINGS and self._open[-1].name in HEADINGS:
            self._close_from(len(self._open) - 1)
        if name == "table" and self._open[-1].name in _TABLE_FRAME:
            self._close({"table"}, set())

        is_foreign = (
            name in _FOREIGN
            or attributes.endswith("/")
            and self._find(_FOREIGN, BLOCKS)
        )
        stays_open = name not in _VOID and not (is_foreign and attributes.endswith("/"))
        element = Element(name, _attributes(attributes) if attributes else {})
        if stays_open:
            self._push(element)
        else:
            self._insert(element)
        return stays_open

    def end(self, name: str) -> None:
        if name == "br" or name == "p" and not self._find({"p"}, _SCOPE):
            self._insert(Element(name))
        elif name in _TABLE_PARTS or name == "table":
            self._close({name}, {"table", "template"})
        elif name in BLOCKS:
            self._close(HEADINGS if name in HEADINGS else {name}, _SCOPE)
        elif name in ("template", "object", "button", "select"):
            self._close({name}, set() if name == "template" else _SCOPE)
        elif not self._close({name}, _SCOPE | BLOCKS) and (
            depth := self._find({name}, _SCOPE)
        ):
            # Closing an inline element from inside a nested block leaves the block open.
            self._depths[name].pop()
            self._open[depth] = _CLOSED_SENTINEL

    def _make_room_in_table(self, name: str) -> bool:
        """Unwind the stack to a table element's required parent, adding implied sections and rows."""
        if not (depth := self._find({"table"}, {"template"})):
            return False
        ancestors = (
            ("tbody", "tr") if name in CELLS else ("tbody",) if name == "tr" else ()
        )
        for implied_tag in ancestors:
            depth += 1
            if depth == len(self._open) or self._open[depth].name not in _TABLE_FRAME:
                self._close_from(depth)
                self._push(Element(implied_tag))
        self._close_from(depth + 1)
        return True

    def _push(self, element: Element) -> None:
        self._insert(element)
        self._depths[element.name].append(len(self._open))
        self._open.append(element)

    def _insert(self, node: Element | str) -> None:
        """Append a node to the innermost open element.

        Misplaced table content is inserted before the table (foster parenting).
        """
        parent = self._open[-1]
        if parent.name in _TABLE_FRAME and (
            isinstance(node, str) or node.name not in _TABLE_PARTS
        ):
            self._open[self._find({"table"}, set()) - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _find(self, names: Set[str], boundaries: Set[str]) -> int:
        """Return the depth of the innermost open element in ``names``, or 0 if none is in scope."""
        if self._open[-1].name in names:
            return len(self._open) - 1
        depth = self._innermost(names)
        return depth if depth and depth >= self._innermost(boundaries) else 0

    def _innermost(self, names: Set[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, names) if depths], default=0
        )

    def _close(self, names: Set[str], boundaries: Set[str]) -> bool:
        if depth := self._find(names, boundaries):
            self._close_from(depth)
        return bool(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] is _CLOSED_SENTINEL:
            if (element := self._open.pop()) is not _CLOSED_SENTINEL:
                self._depths[element.name].pop()
