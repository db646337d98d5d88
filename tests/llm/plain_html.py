"""Random well-formed HTML and a slow, recursive reference renderer that needs no HTML parsing."""

import random
from dataclasses import dataclass, field
from itertools import count, zip_longest

CLASSES = "abc"
INLINE_TAGS = ("span", "b")
MARGIN_TAGS = ("p", "ul", "ol", "blockquote", "table")
REQUIRED_CHILD_TAGS = {
    "ul": "li",
    "ol": "li",
    "table": "tbody",
    "tbody": "tr",
    "tr": "td",
}
STYLES = [("display", "none"), ("display", "block"), ("display", "inline")]
STYLES += [("visibility", "hidden"), ("visibility", "visible")]


@dataclass(eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    names: list[str] = field(default_factory=list)
    hidden: bool = False
    style: list[tuple] = field(default_factory=list)
    children: list = field(default_factory=list)


def random_page(seed):
    """Return the HTML source of a random page and its expected extracted text."""
    rng, word_counter = random.Random(seed), count()

    def make_declaration():
        return *rng.choice(STYLES), rng.random() < 0.3

    def build_subtree(tag, parent, depth):
        class_selectors = [
            f".{name}" for name in rng.sample(CLASSES, rng.randint(0, 2))
        ]
        node = Node(
            tag,
            parent,
            class_selectors + ["#x"] * (rng.random() < 0.15),
            rng.random() < 0.04,
        )
        node.style = [make_declaration()] * (rng.random() < 0.1)
        allowed_tags = ["", "", "br", *INLINE_TAGS] + ["div", *MARGIN_TAGS] * (
            tag not in ("p", *INLINE_TAGS)
        )
        for _ in range(0 if tag == "br" else rng.randint(1, 4)):
            child_tag = REQUIRED_CHILD_TAGS.get(tag) or (
                rng.choice(allowed_tags) if depth < 6 else ""
            )
            text = f"w{next(word_counter)}" + rng.choice(["", " ", " \n "])
            node.children.append(
                build_subtree(child_tag, node, depth + 1) if child_tag else text
            )
        return node

    def make_selector_step(combinators):
        selectors = rng.sample([".a", ".b", ".c", "#x"], rng.choice([0, 1, 1, 2]))
        tags = [rng.choice(["div", "p", "li", "td", "tr", *INLINE_TAGS])]
        return (
            rng.choice(combinators),
            tags * (not selectors or rng.random() < 0.3) + selectors,
        )

    body = build_subtree("body", None, 0)
    rules = [
        (
            [
                make_selector_step([""]),
                *(make_selector_step("  >+~") for _ in range(rng.randint(0, 2))),
            ],
            make_declaration(),
        )
        for _ in range(rng.randint(0, 8))
    ]
    stylesheet = "".join(
        "".join(combinator + "".join(parts) for combinator, parts in steps)
        + f"{{{_render_css([declaration])}}}"
        for steps, declaration in rules
    )
    text = "\n".join(
        _render_lines(
            _get_layout_events(Node("html", children=[body]), rules, "visible")
        )
    )
    return f"<style>{stylesheet}</style>{_render_html(body)}", text


def _render_css(declarations):
    return ";".join(
        f"{name}:{value}" + "!important" * important
        for name, value, important in declarations
    )


def _render_html(node):
    if isinstance(node, str):
        return node
    classes = " ".join(name[1:] for name in node.names if name[0] == ".")
    extra_attrs = " id=x" * ("#x" in node.names) + " hidden" * node.hidden
    start_tag = (
        f'<{node.tag} class="{classes}" style="{_render_css(node.style)}"{extra_attrs}>'
    )
    return (
        start_tag
        + "".join(map(_render_html, node.children))
        + f"</{node.tag}>" * (node.tag != "br")
    )


def _matches_selector(steps, node):
    *previous_steps, (combinator, parts) = steps
    if not set(parts) <= {node.tag, *node.names}:
        return False
    ancestors = [node]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    siblings = node.parent.children if node.parent else [node]
    previous_siblings = [
        sibling
        for sibling in siblings[: siblings.index(node)]
        if isinstance(sibling, Node)
    ]
    candidates = {
        " ": ancestors[1:],
        ">": ancestors[1:2],
        "~": previous_siblings,
        "+": previous_siblings[-1:],
    }
    return not previous_steps or any(
        _matches_selector(previous_steps, candidate)
        for candidate in candidates[combinator]
    )


def _value(node, rules, property_name, default):
    candidates = [((), default)]
    for order, (steps, (name, value, important)) in enumerate(rules):
        if name == property_name and _matches_selector(steps, node):
            prefixes = [part[0] for _, parts in steps for part in parts]
            specificity = (
                prefixes.count("#"),
                prefixes.count("."),
                sum(map(str.isalpha, prefixes)),
            )
            candidates.append(((important, 0, specificity, order), value))
    candidates += [
        ((important, 1), value)
        for name, value, important in node.style
        if name == property_name
    ]
    return max(candidates)[1]


def _shown(parent, rules, visibility):
    for child in parent.children:
        if isinstance(child, str):
            yield from [(child, None, visibility)] * (visibility == "visible")
            continue
        default_display = (
            "none"
            if child.hidden
            else "inline" if child.tag in ("br", *INLINE_TAGS) else "block"
        )
        if (display := _value(child, rules, "display", default_display)) != "none":
            yield child, display, _value(child, rules, "visibility", visibility)


def _get_layout_events(parent, rules, inherited_visibility):
    """Yield layout events for the children of `parent`.

    An event is a text string, None for a line break, 0 for a block boundary, 1 for a block
    boundary with a margin, or a list of already rendered lines.
    """
    item_counter = count(1)
    for node, display, visibility in _shown(parent, rules, inherited_visibility):
        if isinstance(node, str) or node.tag == "br":
            yield node if isinstance(node, str) else None
            continue
        marker = (
            f"{next(item_counter)}. "
            if parent.tag == "ol"
            else "- " if node.tag == "li" else "  "
        )
        if display == "inline" and node.tag != "table":
            yield from _get_layout_events(node, rules, visibility)
            continue
        margin = int(
            node.tag in MARGIN_TAGS
            and not (node.tag in ("ul", "ol") and parent.tag == "li")
        )
        yield margin
        if node.tag == "table":
            yield _table(node, rules, visibility)
        elif node.tag in ("li", "blockquote"):
            lines = enumerate(
                _render_lines(_get_layout_events(node, rules, visibility))
            )
            yield [
                line and (" " * len(marker) if i else marker) + line
                for i, line in lines
            ]
        else:
            yield from _get_layout_events(node, rules, visibility)
        yield margin


def _render_lines(events):
    lines, text, breaks, margin = [], "", 0, 0
    for event in [*events, 0]:
        if isinstance(event, str):
            text += event
            continue
        if new_lines := (
            event if isinstance(event, list) else [" ".join(text.split())] * bool(text)
        ):
            lines += [""] * max(breaks, margin) * bool(lines) + new_lines
            breaks = margin = 0
        breaks += event is None and not text
        text, margin = "", margin or event == 1
    return lines


def _table(table, rules, visibility):
    rows = [
        [
            _render_lines(_get_layout_events(cell, rules, cell_visibility))
            for cell, _, cell_visibility in _shown(row, rules, row_visibility)
        ]
        for group, _, group_visibility in _shown(table, rules, visibility)
        for row, _, row_visibility in _shown(group, rules, group_visibility)
    ]
    columns = zip_longest(*rows, fillvalue=[])
    widths = [
        max((len(line) + 2 for cell in column for line in cell), default=0)
        for column in columns
    ]
    return [
        "".join(map(str.ljust, texts, widths)).rstrip()
        for row in rows
        for texts in zip_longest(*row, fillvalue="")
    ]
