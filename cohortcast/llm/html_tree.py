"""Lenient HTML parser that builds an element tree, inferring omitted end tags and table elements."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# Tag categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = {"caption", "tr"} | CELLS | ROW_GROUPS
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS
BLOCK_TAGS |= set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure".split()
)
BLOCK_TAGS |= set(
    "footer form header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
FOREIGN_TAGS = {"math", "svg"}
# Scope boundaries: an end tag inside one of these cannot close an element outside it.
SCOPE_TAGS = {
    "applet",
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
} | CELLS
TABLE_SCOPE_TAGS = {"table", "template"}
ITEM_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, ITEM_SCOPE_TAGS),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    "table": ({"table"}, SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
}

# Nesting depth is capped, as in browsers. Deeper content is attached to the deepest allowed element.
MAX_DEPTH = 128

# Matches a comment, declaration or tag. Each also terminates at end of input, so text is never rescanned.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def descendants(self, tag: str) -> Iterator["Element"]:
        """Yield the outermost descendants with the given tag, skipping ``svg`` and ``template`` subtrees."""
        for child in self.children:
            if isinstance(child, Element) and child.tag not in ("svg", "template"):
                yield from [child] if child.tag == tag else child.descendants(tag)


def parse(markup: str) -> Element:
    """Parse HTML into a tree. The root represents ``html``, ``head`` and ``body``, even if those tags are omitted."""
    markup = (
        markup.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    markup = OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", markup)
    builder, position = _TreeBuilder(), 0
    while match := MARKUP.search(markup, position):
        builder.add_text(unescape(markup[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "html").lower()
        if tag in ("html", "head", "body"):
            continue
        if match["end"]:
            builder.end(tag)
            continue
        attribute_matches = reversed(ATTRIBUTE.findall(match["attributes"]))
        builder.start(
            tag,
            {
                name.lower(): unescape("".join(values))
                for name, *values in attribute_matches
            },
        )
        if match["attributes"].endswith("/") and builder.find(FOREIGN_TAGS, ()):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                .search(markup, position)
                .start()
            )
            builder.add_text(
                unescape(markup[position:end])
                if tag in ("textarea", "title")
                else markup[position:end]
            )
            position = end
    builder.add_text(unescape(markup[position:]))
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in TABLE_PART_TAGS and not self._prepare_table(tag):
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        self._insert(Element(tag, attributes))

    def end(self, tag: str) -> None:
        scope_tags = (
            TABLE_SCOPE_TAGS
            if tag == "table" or tag in TABLE_PART_TAGS
            else SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS
        )
        depth = self.find(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            () if tag == "template" else scope_tags,
        )
        nested = self.open[depth + 1 :]
        if not depth:
            if tag in ("br", "p"):
                self.open[-1].children.append(Element(tag))
        elif (
            nested
            and nested[0].tag in BLOCK_TAGS
            and not (tag in BLOCK_TAGS or tag in SCOPE_TAGS or tag in TABLE_PART_TAGS)
        ):
            # Misnested inline end tag, as in <b><p>one</b>two: reparent the block and keep it open.
            self.open[depth - 1].children.append(self.open.pop(depth).children.pop())
        else:
            del self.open[depth:]

    def find(self, tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_tags:
                break
        return 0

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> None:
        if depth := self.find(tags, scope_tags):
            del self.open[depth:]

    def _insert(self, element: Element) -> None:
        self.open[-1].children.append(element)
        if element.tag not in VOID_TAGS and (
            len(self.open) < MAX_DEPTH or element.tag in RAW_TEXT_TAGS
        ):
            self.open.append(element)

    def _prepare_table(self, tag: str) -> bool:
        """Close or insert elements so that a table part has a valid parent. Return False outside a table."""
        parent_tags = {"table"} | (
            ROW_GROUPS | {"tr"}
            if tag in CELLS
            else ROW_GROUPS if tag == "tr" else set()
        )
        depth = self.find(parent_tags, TABLE_SCOPE_TAGS)
        if depth:
            del self.open[depth + 1 :]
            if self.open[-1].tag == "table" and len(parent_tags) > 1:
                self._insert(Element("tbody"))
            if tag in CELLS and self.open[-1].tag != "tr":
                self._insert(Element("tr"))
        return depth > 0
