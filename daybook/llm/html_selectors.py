"""Parse CSS selectors into chains of steps, each of which matches a single element."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from daybook.llm.html_tree import Element


class ElementPosition(NamedTuple):
    """An element and its 1-based index (`number`) among its parent's `n_siblings` elements."""

    element: Element
    number: int
    n_siblings: int


Test = Callable[[ElementPosition], bool]

# Specificity weights for ID, class (also attribute and pseudo-class) and type selectors.
ID, CLASS, TAG = 1 << 40, 1 << 20, 1

# Pseudo-classes that never match on a freshly loaded page.
_INTERACTION_PSEUDO_CLASSES = {
    "active",
    "focus",
    "focus-visible",
    "focus-within",
    "hover",
    "target",
    "visited",
}
_PSEUDO_CLASSES: dict[str, Test] = {
    **dict.fromkeys(_INTERACTION_PSEUDO_CLASSES, lambda position: False),
    "root": lambda position: position.element.tag == "html",
    "empty": lambda position: not position.element.children,
    "link": lambda position: position.element.tag == "a"
    and "href" in position.element.attributes,
    "checked": lambda position: not {"checked", "selected"}.isdisjoint(
        position.element.attributes
    ),
    "disabled": lambda position: "disabled" in position.element.attributes,
    "first-child": lambda position: position.number == 1,
    "last-child": lambda position: position.number == position.n_siblings,
    "only-child": lambda position: position.n_siblings == 1,
}
_ATTRIBUTE_OPERATORS: dict[str, Callable[[str, str], bool]] = {
    "": lambda value, expected: True,
    "=": lambda value, expected: value == expected,
    "~=": lambda value, expected: expected in value.split(),
    "|=": lambda value, expected: f"{value}-".startswith(f"{expected}-"),
    "^=": lambda value, expected: bool(expected) and value.startswith(expected),
    "$=": lambda value, expected: bool(expected) and value.endswith(expected),
    "*=": lambda value, expected: bool(expected) and expected in value,
}

_NAME = r"(?:[\w-]|\\[0-9a-fA-F]{1,5}\s?|\\.)++"
_TOKEN = re.compile(
    rf"""\s*+(?P<combinator>[>+~])\s*+ | (?P<space>\s++) | (?P<sign>[.\#]?)(?P<name>{_NAME}|\*)
    | \[\s*+(?P<attribute>{_NAME})\s*+
        (?:(?P<comparison>[~|^$*]?=)\s*+(?P<value>"[^"]*+"|'[^']*+'|{_NAME})\s*+)?\]
    | :(?P<pseudo>[\w-]++)(?:\((?P<argument>(?:[^()]|\([^()]*+\))*+)\))?""",
    re.VERBOSE,
)
_SELECTOR_LIST_ITEM = re.compile(
    r"(?:\[[^][]*+\]|\((?:[^()]|\([^()]*+\))*+\)|\\.|[^,])++"
)
_ESCAPE = re.compile(r"\\(?:([0-9a-fA-F]{1,5})\s?|(.))")
_NTH_EXPRESSION = re.compile(r"(?:([+-]?)([0-9]{0,9})n)?([+-]?[0-9]{1,9})?")


@dataclass(slots=True, eq=False)
class SelectorStep:
    """A compound selector that requires all `tests`, joined to the previous step by `combinator`.

    `key` is an ID, class or tag that a matching element must have, or `*` if there is none.
    """

    combinator: str = ""
    key: str = "*"
    specificity: int = 0
    tests: list[Test] = field(default_factory=list)

    def fits(self, position: ElementPosition) -> bool:
        return all(predicate(position) for predicate in self.tests)


def parse_selectors(text: str) -> Iterator[list[SelectorStep] | None]:
    """Parse a selector list, yielding each selector's steps, or None if it is unsupported."""
    return (
        _parse_selector(selector.strip())
        for selector in _SELECTOR_LIST_ITEM.findall(text)
    )


def get_selector_keys(element: Element) -> set[str]:
    """Return the lookup keys of all selector steps that could match `element`."""
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _parse_selector(selector: str) -> list[SelectorStep] | None:
    steps, offset = [SelectorStep()], 0
    while token := _TOKEN.match(selector, offset):
        offset, step = token.end(), steps[-1]
        if token["combinator"] or token["space"]:
            steps.append(SelectorStep(token["combinator"] or " "))
            continue
        predicate, specificity = _parse_simple_selector(token)
        if predicate is None:
            return None
        step.tests.append(predicate)
        step.specificity += specificity
        if name := _unescape_identifier(token["name"] or ""):
            step.key = token["sign"] + name if token["sign"] else name.lower()
    return (
        steps if offset == len(selector) and all(step.tests for step in steps) else None
    )


def _parse_simple_selector(token: re.Match) -> tuple[Test | None, int]:
    """Return the predicate and specificity of a simple selector."""
    if token["pseudo"]:
        return _parse_pseudo_class(token["pseudo"].lower(), token["argument"])
    if token["attribute"]:
        expected = _unescape_identifier((token["value"] or "").strip("\"'"))
        return (
            _build_attribute_matcher(
                token["attribute"].lower(), token["comparison"] or "", expected
            ),
            CLASS,
        )
    name = _unescape_identifier(token["name"])
    if token["sign"] == "#":
        return _build_attribute_matcher("id", "=", name), ID
    if token["sign"] == ".":
        return _build_attribute_matcher("class", "~=", name), CLASS
    tag = name.lower()
    return (lambda position: tag in ("*", position.element.tag)), TAG * (tag != "*")


def _build_attribute_matcher(attribute: str, op: str, expected: str) -> Test:
    def matches_attribute(position: ElementPosition) -> bool:
        value = position.element.attributes.get(attribute)
        return value is not None and _ATTRIBUTE_OPERATORS[op](value, expected)

    return matches_attribute


def _parse_pseudo_class(name: str, argument: str | None) -> tuple[Test | None, int]:
    if not argument:
        return _PSEUDO_CLASSES.get(name), CLASS
    if name == "nth-child":
        return _parse_nth_child("".join(argument.lower().split())), CLASS
    selectors = (
        list(parse_selectors(argument)) if name in ("is", "not", "where") else []
    )
    alternatives = [steps[0] for steps in selectors if steps and len(steps) == 1]
    if not alternatives or len(alternatives) < len(selectors):
        return None, 0
    specificity = (
        0 if name == "where" else max(step.specificity for step in alternatives)
    )
    return (
        lambda position: any(step.fits(position) for step in alternatives)
        != (name == "not")
    ), specificity


def _parse_nth_child(expression: str) -> Test | None:
    match = _NTH_EXPRESSION.fullmatch(
        {"odd": "2n+1", "even": "2n"}.get(expression, expression)
    )
    if not match:
        return None
    sign = match[1]
    coefficient = match[2]
    offset = int(match[3] or 0)
    stride = 0 if coefficient is None else int(sign + (coefficient or "1"))
    indices = range(offset, 2**62 if stride > 0 else 0, stride) if stride else [offset]
    return lambda position: position.number in indices


def _unescape_identifier(name: str) -> str:
    return _ESCAPE.sub(lambda escape: escape[2] or chr(int(escape[1], 16)), name)
