"""Detect elements hidden by a page's embedded style sheets.

Matching is conservative, so text is kept whenever its visibility is uncertain. A rule hides an element only if it
definitely applies: its selector is a tag, a class, an id, or a tag with one class or id, and it is outside any
``@media`` block. A rule that makes an element visible is honoured wherever it might apply.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pixledger.llm.html_tree import Element

HIDING_VALUES = frozenset("collapse hidden none".split())

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_COMBINATOR = re.compile(r"[\s>+~]")
_SUBJECT = re.compile(r"([a-zA-Z][\w-]*)?([.#][\w-]+)?")

# Rules for generated content and user interaction states do not affect an element's initial visibility.
_STATE_OR_PSEUDO_ELEMENT = re.compile(
    r"(?<!\():(?:active|after|before|focus|hover|target)\b"
)

_TAG_WEIGHT, _NAME_WEIGHTS, _DOUBT_WEIGHT = 1, {"": 0, ".": 10, "#": 100}, 1000


class _CascadeValue(NamedTuple):
    """A CSS property value, ordered by importance, specificity and source order. The greatest matching value wins."""

    important: bool
    weight: int
    order: int
    value: str


class StyleSheets:
    """The ``display`` and ``visibility`` rules parsed from ``style`` elements, indexed by selector subject."""

    def __init__(self, styles: Iterable[Element]):
        self._rules: dict[tuple[str, str], _CascadeValue] = {}
        self._count = 0
        for style in styles:
            is_unconditional = style.attributes.get("media", "").strip().lower() in (
                "",
                "all",
                "screen",
            )
            open_blocks = []
            for text, brace in _UP_TO_BRACE.findall(
                _COMMENT.sub("", "".join(style.children))
            ):
                if brace == "{":
                    open_blocks.append(text.rpartition(";")[2])
                elif open_blocks:
                    self._add(
                        open_blocks.pop(), text, is_unconditional and not open_blocks
                    )

    def _add(self, selectors: str, block: str, is_unconditional: bool) -> None:
        declarations = {
            name: (value, bool(important))
            for name, value, important in _DECLARATION.findall(block.lower())
        }
        self._count += 1
        for selector in map(str.strip, selectors.split(",") if declarations else ()):
            if _STATE_OR_PSEUDO_ELEMENT.search(selector):
                continue
            tag, qualifier = _SUBJECT.match(_COMBINATOR.split(selector)[-1]).groups("")
            always_applies = is_unconditional and tag + qualifier == selector != ""
            specificity = (
                _TAG_WEIGHT * bool(tag) + _NAME_WEIGHTS[qualifier[:1]]
                if always_applies
                else _DOUBT_WEIGHT
            )
            for property_name, (value, important) in declarations.items():
                if always_applies or value not in HIDING_VALUES:
                    key = tag.lower() + qualifier, property_name
                    candidate = _CascadeValue(
                        important, specificity, self._count, value
                    )
                    self._rules[key] = max(self._rules.get(key, candidate), candidate)

    def declarations(self, element: Element) -> list[tuple[str, str]]:
        """Return the element's cascaded ``visibility`` if a rule sets it, and its ``display`` if that is ``none``.

        Rules for ``body`` are ignored, because pages that hide the entire body do so only until a script has run.
        """
        if not self._rules or element.tag == "body":
            return []
        qualifiers = ["", "#" + element.attributes.get("id", "")]
        qualifiers += [
            "." + class_name
            for class_name in element.attributes.get("class", "").split()
        ]
        subjects = [*qualifiers, *(element.tag + qualifier for qualifier in qualifiers)]
        resolved = []
        for property_name in ("display", "visibility"):
            cascaded = max(
                filter(
                    None,
                    (self._rules.get((subject, property_name)) for subject in subjects),
                ),
                default=None,
            )
            if cascaded and (property_name == "visibility" or cascaded.value == "none"):
                resolved.append((property_name, cascaded.value))
        return resolved
