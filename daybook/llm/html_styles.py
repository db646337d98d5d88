"""Resolve the CSS cascade for the properties that control element visibility and text layout.

Declarations are ranked by importance, then inline style over style sheet, then layer, specificity
and source order. Selectors are matched top-down. Each element passes its partial matches to its
children, so selectors never revisit ancestors and matching cost is independent of depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from daybook.llm.html_conditions import Viewport, is_supported
from daybook.llm.html_lists import LIST_STYLES, TYPE_ATTRIBUTES
from daybook.llm.html_selectors import (
    ElementPosition,
    SelectorStep,
    get_selector_keys,
    parse_selectors,
)
from daybook.llm.html_tree import BLOCKS, LISTS, TABLE_PARTS, Element

# Elements that a browser with scripting enabled never renders, or whose content it replaces.
UNRENDERED = {
    *"annotation audio canvas datalist defs desc head iframe metadata noembed noframes".split(),
    *"noscript rp script style template title video".split(),
}
PREFORMATTED = {"listing", "pre", "textarea", "xmp"}
DISPLAYED_AS_BLOCKS = BLOCKS | TABLE_PARTS | {"option"}

# The CSS keywords for each property, with the initial value first.
KEYWORDS = {
    "display": """inline none block contents flex flow-root grid list-item inline-block inline-flex
        inline-grid inline-table table table-caption table-cell table-row table-row-group
        table-header-group table-footer-group""".split(),
    "visibility": "visible hidden collapse".split(),
    "white-space": "normal nowrap pre pre-line pre-wrap break-spaces".split(),
    "list-style-type": LIST_STYLES,
}
CSS_WIDE_KEYWORDS = ("inherit", "initial", "revert", "unset")

_STRING = r""""(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?"""
_COMMENT = re.compile(rf"({_STRING})|/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(rf"((?:{_STRING}|[^{{}}\"']++)*+)([{{}}]|\Z)")
_STATEMENT = re.compile(rf"(?:{_STRING}|[^;\"']++)++")
_DECLARATION = re.compile(r"\s*+([\w-]++)\s*+:([\w\s-]++)(!\s*+important)?\s*+")
_AT_RULE = re.compile(r"\s*+@([\w-]*+)(.*)", re.DOTALL)

# (precedence, property name, value)
Declaration = tuple[tuple[int, ...], str, str]


class Style(NamedTuple):
    """Computed values, plus pending selector steps for descendants (`below`) and `children`."""

    display: str = "block"
    visibility: str = "visible"
    white_space: str = "normal"
    list_style: str = "disc"
    below: frozenset[SelectorStep] = frozenset()
    children: frozenset[SelectorStep] = frozenset()


@dataclass(slots=True, eq=False)
class Layer:
    """A cascade layer. `inner` holds its sublayers in order of first declaration."""

    inner: dict[str | int, "Layer"] = field(default_factory=dict)

    def named(self, path: str) -> "Layer":
        """Get or create the layer at a dotted path. An empty name creates an anonymous layer."""
        layer = self
        for name in path.strip().split("."):
            layer = layer.inner.setdefault(name or len(layer.inner), Layer())
        return layer

    def strongest_first(self) -> Iterator["Layer"]:
        """Yield layers by precedence: parents before sublayers, later siblings before earlier."""
        stack = [self]
        while stack:
            yield (layer := stack.pop())
            stack += layer.inner.values()


class Block(NamedTuple):
    """A CSS block: whether it applies, its layer, and the list that collects its declarations."""

    holds: bool
    layer: Layer
    declared: list[tuple[Layer, Declaration]] | None = None


class Cascade:
    """The rules from a page's `style` elements that apply to the given `viewport`.

    Nested rules and rules with an unsupported selector or condition are ignored.
    """

    def __init__(self, sheets: list[Element], viewport: Viewport):
        self._steps: dict[str, list[SelectorStep]] = defaultdict(list)
        self._following: dict[SelectorStep, SelectorStep] = {}
        self._declared: dict[SelectorStep, list[Declaration]] = {}
        root_layer = Layer()
        rules = [
            rule
            for sheet in sheets
            for rule in _parse_rules(sheet, viewport, root_layer)
        ]
        layer_ranks = {
            layer: rank for rank, layer in enumerate(root_layer.strongest_first())
        }
        for source_order, (selectors, declarations) in enumerate(rules):
            # Layer precedence is reversed for `!important` declarations.
            ranked_declarations = [
                (
                    (important, False, layer_ranks[layer] * (1 if important else -1)),
                    name,
                    value,
                )
                for layer, ((important, _), name, value) in declarations
            ]
            for steps in filter(None, parse_selectors(selectors)):
                specificity = sum(step.specificity for step in steps)
                self._declared[steps[-1]] = [
                    ((*precedence, specificity, source_order, index), name, value)
                    for index, (precedence, name, value) in enumerate(
                        ranked_declarations
                    )
                ]
                self._following.update(pairwise(steps))
                for step in steps:
                    self._steps[step.key].append(step)

    def shown(
        self, parent: Element, inherited: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        """Yield each child that is not hidden, along with its computed style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        n_elements = sum(
            isinstance(child, Element) for child in parent.children if self._steps
        )
        ordinal = 0
        sibling_steps = inherited.children
        adjacent_steps = frozenset()
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed and inherited.visibility == "visible":
                    yield child, inherited
                continue
            ordinal += 1
            declarations, next_steps = [], defaultdict(set)
            if self._steps:
                position = ElementPosition(child, ordinal, n_elements)
                for step in self._fitted(
                    position, inherited.below, sibling_steps, adjacent_steps
                ):
                    if next_step := self._following.get(step):
                        next_steps[next_step.combinator].add(next_step)
                    declarations += self._declared.get(step, ())
                sibling_steps = _union_steps(sibling_steps, next_steps["~"])
                adjacent_steps = next_steps["+"]
            if child.tag not in UNRENDERED and (
                not is_collapsed or child.tag == "summary"
            ):
                descendant_steps = _union_steps(inherited.below, next_steps[" "])
                child_steps = frozenset(next_steps[">"])
                style = Style(
                    *_compute_property_values(child, inherited, declarations),
                    descendant_steps,
                    child_steps,
                )
                if style.display != "none":
                    yield child, style

    def _fitted(
        self, position: ElementPosition, *pending: frozenset[SelectorStep]
    ) -> Iterator[SelectorStep]:
        """Yield the steps that match the element and either start a selector or are `pending`."""
        for key in get_selector_keys(position.element):
            for step in self._steps.get(key, ()):
                is_candidate = not step.combinator or any(
                    step in steps for steps in pending
                )
                if is_candidate and step.fits(position):
                    yield step


def _union_steps(
    steps: frozenset[SelectorStep], new_steps: set[SelectorStep]
) -> frozenset[SelectorStep]:
    """Return the union of both sets, avoiding a copy if `new_steps` adds nothing."""
    return steps if new_steps <= steps else steps | new_steps


def _compute_property_values(
    element: Element, inherited: Style, declarations: list[Declaration]
) -> list[str]:
    """Resolve each property from its highest-precedence declaration or the browser default."""
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    values = [
        "none" if is_hidden else "block" if tag in DISPLAYED_AS_BLOCKS else "inline",
        inherited.visibility,
        "pre" if tag in PREFORMATTED else inherited.white_space,
        "decimal" if tag == "ol" else "disc" if tag in LISTS else inherited.list_style,
    ]
    if "type" in attributes and tag in ("li", "ol"):
        values[-1] = TYPE_ATTRIBUTES.get(attributes["type"], values[-1])
    if "style" in attributes:
        inline = _parse_declarations(attributes["style"])
        declarations = declarations + [
            ((important, True, index), *rest) for (important, index), *rest in inline
        ]
    cascaded_values = {name: value for _, name, value in sorted(declarations)}
    for index, name in enumerate(KEYWORDS if cascaded_values else ()):
        initial, value = KEYWORDS[name][0], cascaded_values.get(name, "revert")
        unset = initial if name == "display" else inherited[index]
        keyword_values = dict(
            zip(CSS_WIDE_KEYWORDS, (inherited[index], initial, values[index], unset))
        )
        values[index] = keyword_values.get(value, value)
    # Children of a flex or grid container are blockified.
    if values[0].startswith("inline") and inherited.display.endswith(("flex", "grid")):
        values[0] = values[0].removeprefix("inline").lstrip("-") or "block"
    return values


def _parse_declarations(block: str) -> list[Declaration]:
    """Parse the valid declarations of supported properties, recording importance and position."""
    declarations = []
    statements = _STATEMENT.findall(_strip_comments(block).lower())
    for match in filter(None, map(_DECLARATION.fullmatch, statements)):
        name, value = match[1], match[2].strip()
        if name == "list-style":
            # If the shorthand also specifies a type, `none` refers to `list-style-image`.
            types = {*value.split()} - {"inside", "outside"}
            name = "list-style-type"
            value = min(types - {"none"} or types or {"disc"})
        if name in KEYWORDS and (value in KEYWORDS[name] or value in CSS_WIDE_KEYWORDS):
            declarations.append(((bool(match[3]), len(declarations)), name, value))
    return declarations


def _parse_rules(
    sheet: Element, viewport: Viewport, root_layer: Layer
) -> list[tuple[str, list[tuple[Layer, Declaration]]]]:
    """Parse each rule's selectors and declarations. Unclosed rules end with the style sheet."""
    rules = []
    blocks = [Block(viewport.matches(sheet.attributes.get("media", "")), root_layer)]
    for text, brace in _UP_TO_BRACE.findall(_strip_comments(sheet.children[0])):
        block, statements = blocks[-1], _STATEMENT.findall(text)
        prelude = statements.pop() if brace == "{" and statements else ""
        if block.holds and block.declared is not None:
            block.declared.extend(
                (block.layer, decl)
                for decl in _parse_declarations(";".join(statements))
            )
        elif block.holds:
            for at_rule in filter(None, map(_AT_RULE.match, statements)):
                for path in (
                    at_rule[2].split(",") if at_rule[1].lower() == "layer" else ()
                ):
                    block.layer.named(path)

        if brace != "{":
            del blocks[max(1, len(blocks) - 1) :]
        elif block.holds and (at_rule := _AT_RULE.match(prelude)):
            blocks.append(
                _open_nested_block(block, at_rule[1].lower(), at_rule[2], viewport)
            )
        else:
            blocks.append(
                Block(block.holds and block.declared is None, block.layer, [])
            )
            rules.append((prelude, blocks[-1].declared))
    return [
        (selectors, declarations) for selectors, declarations in rules if declarations
    ]


def _open_nested_block(
    parent: Block, keyword: str, prelude: str, viewport: Viewport
) -> Block:
    if keyword == "layer":
        return parent._replace(layer=parent.layer.named(prelude))
    if keyword == "media":
        return parent._replace(holds=viewport.matches(prelude))
    return parent._replace(
        holds=keyword == "supports" and is_supported(prelude.lower())
    )


def _strip_comments(css: str) -> str:
    return _COMMENT.sub(r"\1", css)
