"""Resolve CSS properties from a page's embedded style sheets and inline ``style`` attributes.

Only ``display: none`` and ``visibility`` are read from style sheets. Compound selectors (tag,
classes and id) are matched exactly and follow the CSS cascade. Other rules are conditional on the
viewport or an element's context. They can show text but never hide it, so ambiguous text is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from orderlake.llm.html_tree import Element

INVISIBLE = ("hidden", "collapse")
# Properties read from style sheets, mapped to the value that non-hiding values are normalized to.
_VISIBLE_STYLE_VALUES = {"display": "", "visibility": "visible"}

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_BRACKETED = re.compile(r"\([^()]*+\)|(?<!\\)\[[^\[\]]*+\]")
# Pseudo-elements for generated content, and pseudo-classes that match nothing on page load.
_NEVER_MATCHES = re.compile(r"(?<!\\):(?:active|after|before|focus|hover)\b")
_NAME = r"(?:[\w-]|\\.)++"
_COMPOUND = re.compile(rf"(?:\*|([\w-]*+))((?:[.#]{_NAME})*+)")
_CLASS_OR_ID = re.compile(rf"[.#]{_NAME}")
# Origins in ascending precedence, for declarations of equal importance.
_SHEET, _IN_DOUBT, _ATTRIBUTE = range(3)


class _Declaration(NamedTuple):
    """A CSS declaration that sorts by cascade precedence. The highest wins for each property."""

    important: bool
    origin: int
    specificity: tuple[int, ...]
    position: int
    name: str
    value: str


class StyleSheets:
    """The rules in a page's ``style`` elements, each indexed by one of its simple selectors.

    A simple selector is a tag, a ``.class``, an ``#id`` or ``*``, which matches every element.
    """

    def __init__(self, root: Element):
        self._rules: dict[str, list[tuple[set[str], _Declaration]]] = defaultdict(list)
        self._positions = count()
        for sheet in _style_elements(root):
            is_screen_media = sheet.attributes.get("media", "").lower() in (
                "",
                "all",
                "screen",
            )
            for selectors, body, is_nested in _blocks("".join(sheet.children)):
                selectors = _BRACKETED.sub(":condition", selectors)
                unconditional = (
                    is_screen_media and not is_nested and "(" not in selectors
                )
                for name, value, important in _declarations(body):
                    for selector in (
                        selectors.split(",") if name in _VISIBLE_STYLE_VALUES else ()
                    ):
                        self._add(
                            selector.strip(), unconditional, name, value, important
                        )

    def properties(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property of ``element``."""
        attributes = element.attributes
        if not self._rules and "style" not in attributes:
            return {}
        inline_styles = enumerate(_declarations(attributes.get("style", "")))
        matched = [
            _Declaration(important, _ATTRIBUTE, (), position, name, value)
            for position, (name, value, important) in inline_styles
        ]
        classes = (f".{name}" for name in attributes.get("class", "").split())
        keys = {"*", element.name, f"#{attributes.get('id', '')}", *classes}
        for key in keys & self._rules.keys():
            matched += [
                decl
                for required_keys, decl in self._rules[key]
                if required_keys <= keys
            ]
        return {decl.name: decl.value for decl in sorted(matched)}

    def _add(
        self, selector: str, unconditional: bool, name: str, value: str, important: bool
    ) -> None:
        subject = _COMPOUND.match(re.split(r"[\s>+~]", selector)[-1])
        is_exact = unconditional and subject[0] == selector
        hides = value in ("none", *INVISIBLE)
        if not selector or _NEVER_MATCHES.search(selector) or hides and not is_exact:
            return
        tag, qualifiers = subject.groups("")
        keys = [key.replace("\\", "") for key in _CLASS_OR_ID.findall(qualifiers)]
        n_ids = sum(key.startswith("#") for key in keys)
        decl = _Declaration(
            important,
            _SHEET if is_exact else _IN_DOUBT,
            (n_ids, len(keys) - n_ids, bool(tag)),
            next(self._positions),
            name,
            value if hides else _VISIBLE_STYLE_VALUES[name],
        )
        keys.insert(0, tag.lower() or "*")
        self._rules[keys[-1]].append((set(keys), decl))


def _style_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.name == "style":
            yield element
        elif element.name != "template":
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]


def _blocks(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's selectors and body, and whether it is nested, e.g. in ``@media``."""
    selector_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)


def _declarations(body: str) -> Iterator[tuple[str, str, bool]]:
    """Yield the name, value and ``!important`` flag of each declaration."""
    for decl in body.lower().split(";"):
        name, _, value = decl.partition(":")
        value, important_flag, _ = value.partition("!")
        yield name.strip(), value.strip(), bool(important_flag)
