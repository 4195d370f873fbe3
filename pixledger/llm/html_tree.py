"""Parse real-world HTML into an element tree, inferring omitted tags.

Implements the HTML standard's tree construction rules that affect text placement. Parsing is non-recursive and runs
in time linear in the page size, regardless of nesting.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
        | !-- (?:-?> | .*?(?:--!?>|\Z))
        | [!?/][^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
TABLE_SECTION_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split(),
)
_TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "tr"}
_TABLE_STRUCTURE_TAGS = TABLE_SECTION_TAGS | {"table", "tr"}
_FOREIGN_TAGS = frozenset("math svg".split())
_IMPLIED_TAGS = frozenset("body colgroup head html".split())
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}

# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset("table template".split())

# Maps a start tag to (open elements it implicitly closes, scope boundaries).
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE),
    "table": ({"table"}, _SCOPE - {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        TABLE_SECTION_TAGS | {"caption"},
        (TABLE_SECTION_TAGS | {"caption"}, _TABLE_SCOPE),
    ),
}


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "holds_table", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.holds_table = False
        self.children: list[Element | str] = []


class Page(NamedTuple):
    """A parsed page: the element tree and its active ``style`` elements in document order."""

    body: Element
    styles: list[Element]


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): double or single or bare
        for name, double, single, bare in _ATTRIBUTE.findall(source)[::-1]
    }


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page(Element("body", {}), [])
        self._open = [self.page.body]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def add(self, child: Element | str) -> None:
        """Append a child to the current element. Content between cells moves before the table (foster parenting)."""
        parent = self._open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PART_TAGS
        ):
            parent = self._open[self._depths["table"][-1]].children[0]
        parent.children.append(child)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether it opened an element."""
        if (
            tag in _IMPLIED_TAGS
            or tag in _TABLE_PART_TAGS
            and "table" not in self._depths
        ):
            return False
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close(_FOREIGN_TAGS, {"foreignobject"})
            self._close({"p"}, _SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop()
        if tag in _TABLE_PART_TAGS:
            self._enter_table_frame(tag)
        element = Element(tag, attributes)
        self.add(element)
        if tag == "style" and "template" not in self._depths:
            self.page.styles.append(element)
        if tag == "table":
            element.children.append(Element("div", {}))
            self._open[self._innermost({"table"})].holds_table = True
        if (
            tag in VOID_TAGS
            or self_closing
            and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            return False
        self._push(element)
        return True

    def _enter_table_frame(self, tag: str) -> None:
        """Close misplaced elements inside the table, then open any implied section and row that ``tag`` requires."""
        while (
            self._open[-1].tag not in _TABLE_STRUCTURE_TAGS
            and self._open[-1].tag != "template"
        ):
            self._pop()
        if self._open[-1].tag == "table" and (tag in CELL_TAGS or tag == "tr"):
            self.start("tbody", {})
        if self._open[-1].tag in TABLE_SECTION_TAGS and tag in CELL_TAGS:
            self.start("tr", {})

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._pop()
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close({tag}, () if tag == "template" else _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _SCOPE:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _AUTO_CLOSE_RULES["li"][1] if tag == "li" else _SCOPE,
            )
            if tag == "p" and not closed:
                self.add(Element("p", {}))
        elif tag == "br":
            self.add(Element("br", {}))
        else:
            self._close({tag}, _SCOPE | BLOCK_TAGS)


def build_tree(page: str) -> Page:
    """Parse an HTML page. The first child of every table is a ``div`` holding its foster-parented content."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.add(_unescape_entities(page[position : match.start()]))
        position = match.end()
        closing_slash, tag, raw_attrs = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            opened = builder.start(
                tag,
                _parse_attributes(raw_attrs) if raw_attrs else {},
                raw_attrs.endswith("/"),
            )
            if opened and tag in _RAW_TEXT_END:
                text = page[
                    position : _RAW_TEXT_END[tag].search(page, position).start()
                ]
                builder.add(_unescape_entities(text) if tag == "textarea" else text)
                position += len(text)
            elif tag == "pre" and page.startswith("\n", position):
                position += 1
    builder.add(_unescape_entities(page[position:]))
    return builder.page
