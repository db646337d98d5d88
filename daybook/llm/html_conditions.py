"""Evaluate `@media` and `@supports` conditions for a modern browser viewport.

Uses CSS three-valued logic: an unrecognized condition is unknown, and so is its negation.
"""

import operator
import re
from collections.abc import Callable
from typing import NamedTuple

# With this encoding, `and` is `min`, `or` is `max`, and `not x` is `TRUE - x`.
FALSE, UNKNOWN, TRUE = 0.0, 0.5, 1.0

# CSS pixels per length unit.
PIXELS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54}
# Media feature values for a browser with a mouse and default settings.
PREFERENCES = {
    "any-hover": "hover",
    "any-pointer": "fine",
    "forced-colors": "none",
    "hover": "hover",
    "pointer": "fine",
    "prefers-color-scheme": "light",
    "prefers-reduced-motion": "no-preference",
    "scripting": "enabled",
}

_LOGICAL_KEYWORDS = {"and", "not", "only", "or", "selector"}
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
_BOUND = re.compile(r"(min-|max-|)([\w-]++):")
_LENGTH = re.compile(r"([0-9]*+\.[0-9]++|[0-9]++)([a-z]*+)")


class Viewport(NamedTuple):
    """Viewport size in CSS pixels. Defaults to a small desktop screen."""

    width: float = 1280
    height: float = 800

    def matches(self, media: str) -> bool:
        """Return whether any query in a media query list matches. An empty list always matches."""
        queries = [query for query in media.lower().split(",") if query.strip()]
        return not queries or any(
            _evaluate_condition(query, self._feature) == TRUE for query in queries
        )

    def _feature(self, text: str) -> float:
        text = "".join(text.split())
        name, _, expected = text.partition(":")
        if name == "orientation":
            return float(
                expected
                in ("", "landscape" if self.width > self.height else "portrait")
            )
        if actual := PREFERENCES.get(name):
            return float(
                actual == expected
                if expected
                else actual not in ("none", "no-preference")
            )
        if bound := _BOUND.match(text):
            text = bound[2] + {"min-": ">=", "max-": "<=", "": "="}[bound[1]] + expected
        parts = re.split("([<>]=?|=)", text)
        sizes = [self._pixels(part) for part in parts[::2]]
        if None in sizes:
            return UNKNOWN
        comparisons = zip(parts[1::2], sizes, sizes[1:])
        return float(
            all(
                _COMPARISON_OPERATORS[op](left, right)
                for op, left, right in comparisons
            )
        )

    def _pixels(self, text: str) -> float | None:
        if (length := _LENGTH.fullmatch(text)) and length[2] in PIXELS:
            return float(length[1]) * PIXELS[length[2]]
        return self._asdict().get(text.removeprefix("device-"))


def is_supported(condition: str) -> bool:
    """Evaluate `@supports`, treating only `-moz-`, `-ms-` and `-o-` declarations as unsupported."""
    return (
        _evaluate_condition(
            condition, lambda text: float(not re.search("-(?:moz|ms|o)-", text))
        )
        == TRUE
    )


def _evaluate_condition(
    condition: str, evaluate_feature: Callable[[str], float]
) -> float:
    """Evaluate a condition by reducing parenthesized groups to truth values, innermost first."""
    stack: list[list[str | float]] = [[]]
    for token in re.findall(r"[()]|[^()]+", condition):
        if token == "(":
            stack.append([])
        elif token != ")":
            stack[-1] += token.split()
        elif len(stack) == 1:
            return UNKNOWN
        else:
            terms = stack.pop()
            words = [
                term
                for term in terms
                if isinstance(term, str) and term not in _LOGICAL_KEYWORDS
            ]
            stack[-1].append(
                evaluate_feature(" ".join(words))
                if words or not terms
                else _evaluate_terms(terms)
            )
    return _evaluate_terms(stack[0]) if len(stack) == 1 else UNKNOWN


def _evaluate_terms(terms: list[str | float]) -> float:
    """Evaluate a flat list of media types and truth values joined by logical operators."""
    values = [
        float(term in ("all", "screen")) if isinstance(term, str) else term
        for term in terms
        if term not in _LOGICAL_KEYWORDS
    ]
    # A leading `not` negates the whole query; a later one negates only the operand after it.
    if "not" in terms[1:] and values:
        values[-1] = TRUE - values[-1]
    value = (max if "or" in terms else min)(values, default=UNKNOWN)
    return TRUE - value if terms[:1] == ["not"] else value
