"""Parse possibly malformed HTML into a tree, inferring omitted optional tags.

Open elements are indexed by tag, so the cost of processing a tag is independent of nesting depth.
"""

import html
import re
from collections import Counter, defaultdict, deque
from collections.abc import Collection
from dataclasses import dataclass, field

# Element categories from the parsing and rendering sections of the HTML standard.
VOID = {*"area base br col embed hr img input link meta param source track wbr".split()}
RAW_TEXT = {*"iframe noembed noframes noscript script style textarea title xmp".split()}
HEAD_CONTENT = {*"base link meta noframes noscript script style template title".split()}
FORMATTING = {*"a b big code em font i nobr s small strike strong tt u".split()}
FOREIGN = {"math", "svg"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dir", "menu", "ol", "ul"}
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "tfoot", "thead"}
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
BLOCKS = (
    HEADINGS
    | LISTS
    | {
        *"address article aside blockquote center dd details dialog div dl dt fieldset".split(),
        *"figcaption figure footer form header hgroup hr legend li listing main nav p pre".split(),
        *"search section summary table xmp".split(),
    }
)
# Scope boundaries: explicit and implied end tags cannot close elements outside these.
SCOPES = CELLS | {"caption", "foreignobject", "object", "table", "template"}
INLINE_SCOPES = SCOPES | BLOCKS
# Unclosed formatting does not propagate into or out of these elements.
FORMATTING_SCOPES = CELLS | {"caption", "object", "template"}
# `input` types that don't render their value as text.
NON_TEXT_INPUTS = {*"checkbox color file hidden image password radio range".split()}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPES | LISTS),
    "button": ({"button"}, SCOPES),
    "option": ({"option"}, SCOPES | {"select"}),
    "optgroup": ({"optgroup", "option"}, SCOPES | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rb", "rp", "rt"}, SCOPES | {"ruby"})),
    **dict.fromkeys(("rb", "rtc"), ({"rb", "rp", "rt", "rtc"}, SCOPES | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, SCOPES | BLOCKS)),
}

# Maximum open elements moved out of a misnested one, per the standard's adoption agency algorithm.
ADOPTION_STEPS = 8
# Maximum identical formatting elements to reopen, also taken from the standard.
MAX_IDENTICAL_REOPENED = 3
# The standard lets reopened elements grow quadratically with page length. Cap their total size at
# this multiple of the page length, counting each as its attributes plus `ELEMENT_WEIGHT` characters.
REOPENED_WEIGHT, ELEMENT_WEIGHT = 8, 16

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. While it is open, `siblings` references the child list that contains it."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    siblings: list["Element | str"] | None = None


@dataclass(slots=True)
class UnclosedFormattingElements:
    """Formatting elements that were closed without an end tag, added innermost first."""

    by_tag: dict[str, deque[tuple[int, Element]]] = field(default_factory=dict)
    n_added: int = 0

    def add(self, element: Element) -> None:
        self.n_added += 1
        self.by_tag.setdefault(element.tag, deque()).append((self.n_added, element))

    def end(self, tag: str) -> bool:
        """Remove the innermost element with this tag and return whether one was found."""
        return bool(self.by_tag.get(tag) and self.by_tag[tag].popleft())

    def take(self) -> list[Element]:
        """Clear all elements and return those to reopen, outermost first."""
        to_reopen, counts = [], Counter()
        for _, element in sorted(
            entry for entries in self.by_tag.values() for entry in entries
        ):
            counts[key := (element.tag, frozenset(element.attributes.items()))] += 1
            if counts[key] <= MAX_IDENTICAL_REOPENED:
                to_reopen.append(element)
        self.by_tag.clear()
        return to_reopen[::-1]


class Page:
    """A parsed page with its `root` element, optional `title` and style `sheets` in order."""

    def __init__(self, source: str):
        self._head = Element("head")
        self._body = Element("body")
        self.root = Element("html", children=[self._head, self._body])
        self.title: str | None = None
        self.sheets: list[Element] = []
        # An element closed before its descendants leaves a None placeholder on the stack.
        self._open: list[Element | None] = [self._body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_head = True
        self._unclosed = [UnclosedFormattingElements()]
        self._weight_left = REOPENED_WEIGHT * max(len(source), 1 << 16)

        source = source.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
        offset = 0
        while markup := _MARKUP.search(source, offset):
            self._add_text(source[offset : markup.start()])
            is_end_tag, tag, attributes = markup.groups()
            tag, offset = tag and tag.lower(), markup.end()
            if is_end_tag:
                self._end(tag)
            elif tag in ("html", "body"):
                implied_element = self.root if tag == "html" else self._body
                for name, value in _parse_attributes(attributes).items():
                    implied_element.attributes.setdefault(name, value)
                self._in_head &= tag == "html"
            elif tag in RAW_TEXT and not self._closes_itself(tag, attributes):
                end_match = _RAW_TEXT_END[tag].search(source, offset)
                self._add_raw_text(tag, attributes, source[offset : end_match.start()])
                offset = end_match.end()
            elif tag and tag != "head":
                self._start(tag, attributes)
        self._add_text(source[offset:])
        self._close_from(1)

    def _add_text(self, text: str) -> None:
        if self._in_head and len(self._open) == 1:
            text = text.lstrip(" \t\n\f\r")
            self._in_head = not text
        if self._unclosed[-1].by_tag and text.strip(" \t\n\f\r"):
            self._reopen()
        if text:
            self._open[-1].children.append(_unescape_html(text))

    def _reopen(self) -> None:
        """Reopen unclosed formatting elements.

        `<p><b>x<p>y` is parsed as `<p><b>x</b><p><b>y`, so hiding `b` also hides `y`.
        """
        for element in self._unclosed[-1].take():
            attribute_sizes = (
                len(name) + len(value) for name, value in element.attributes.items()
            )
            self._weight_left -= ELEMENT_WEIGHT + sum(attribute_sizes)
            if self._weight_left >= 0:
                self._insert(Element(element.tag, element.attributes), opens=True)

    def _add(self, tag: str, attributes: str, opens: bool) -> Element:
        return self._insert(Element(tag, _parse_attributes(attributes)), opens)

    def _insert(self, element: Element, opens: bool) -> Element:
        tag, parent = element.tag, self._open[-1]
        if self._in_head and parent is self._body:
            self._in_head = tag in HEAD_CONTENT
            parent = self._head if self._in_head else parent
        parent.children.append(element)
        if opens:
            element.siblings = parent.children
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            if tag in FORMATTING_SCOPES:
                self._unclosed.append(UnclosedFormattingElements())
        return element

    def _add_raw_text(self, tag: str, attributes: str, text: str) -> None:
        element = self._add(tag, attributes, opens=False)
        element.children.append(
            _unescape_html(text) if tag in ("textarea", "title") else text
        )
        if tag == "style" and not self._innermost({"template"}):
            self.sheets.append(element)
        elif (
            tag == "title"
            and self.title is None
            and not self._innermost({"svg", "template"})
        ):
            self.title = " ".join(element.children[0].split())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in TABLE_PARTS:
            return self._start_table_part(tag, attributes)
        if tag in BLOCKS:
            self._close(FOREIGN, SCOPES)
            self._close({"p"}, SCOPES)
        elif tag == "a":
            self._end(tag)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if self._unclosed[-1].by_tag and tag not in BLOCKS and tag not in HEAD_CONTENT:
            self._reopen()
        opens = tag not in VOID and not self._closes_itself(tag, attributes)
        element = self._add(tag, attributes, opens)
        if (
            tag == "input"
            and element.attributes.get("type", "").lower() not in NON_TEXT_INPUTS
        ):
            element.children.append(
                f" {_unescape_html(element.attributes.get('value', ''))} "
            )

    def _start_table_part(self, tag: str, attributes: str) -> None:
        """Open a table part, creating any missing parent and closing its open descendants first."""
        table_depth = self._innermost({"table"})
        if table_depth <= self._innermost({"template"}):
            return self._add_text(" ")
        parent_tags = (
            {"tr"} if tag in CELLS else ROW_GROUPS if tag == "tr" else {"table"}
        )
        if self._innermost(parent_tags) < table_depth:
            self._start_table_part("tr" if tag in CELLS else "tbody", "")
        self._close_from(self._innermost(parent_tags) + 1)
        self._add(tag, attributes, opens=True)

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        """Return whether a tag is self-closing. A trailing slash only counts in SVG and MathML."""
        return attributes.endswith("/") and (
            tag in FOREIGN
            or self._innermost(FOREIGN) > self._innermost({"foreignobject"})
        )

    def _end(self, tag: str) -> None:
        if tag in TABLE_PARTS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCKS or tag in SCOPES or tag == "button":
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, SCOPES)
                and tag == "p"
            ):
                self._add("p", "", opens=False)
        elif tag == "br":
            self._start("br", "")
        elif self._unclosed[-1].end(tag):
            return
        elif self._close({tag}, INLINE_SCOPES):
            self._unclosed[-1].by_tag.pop(tag, None)
        elif tag in FORMATTING:
            self._end_around_blocks(tag)

    def _end_around_blocks(self, tag: str) -> None:
        """Close a misnested formatting element and reparent its open descendants.

        `<b><p>x</b>y` is parsed as `<b></b><p><b>x</b>y`, so hiding `b` does not hide `y`.
        """
        depth = self._innermost({tag})
        if not depth or depth < self._innermost(SCOPES):
            return
        misnested, self._open[depth] = self._open[depth], None
        self._depths[tag].pop()
        wrapper, siblings, misnested.siblings = misnested, misnested.siblings, None
        for _ in range(ADOPTION_STEPS):
            child = wrapper.children[-1] if wrapper.children else ""
            if isinstance(child, str) or child.siblings is None:
                break
            siblings.append(wrapper.children.pop())
            wrapper = Element(tag, misnested.attributes, child.children)
            child.siblings, child.children = siblings, [wrapper]
            siblings = child.children

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        """Close the innermost open element in `tags`, along with its descendants.

        Return False if there is no such element or a scope boundary is reached first.
        """
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._innermost(boundaries)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] is None:
            if element := self._open.pop():
                self._depths[element.tag].pop()
                element.siblings = None
                if element.tag in FORMATTING:
                    self._unclosed[-1].add(element)
                elif element.tag in FORMATTING_SCOPES:
                    self._unclosed.pop()

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(text)) if text else ()
    return {name.lower(): "".join(values) for name, *values in matches}


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )
