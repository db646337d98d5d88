"""Format list item markers as dashes, numbers, letters or Roman numerals."""

from string import ascii_lowercase

# CSS `list-style-type` keywords (initial value first) and their HTML `type` attribute equivalents.
LIST_STYLES = (
    """disc circle square none decimal decimal-leading-zero lower-alpha upper-alpha
    lower-latin upper-latin lower-roman upper-roman""".split()
)
TYPE_ATTRIBUTES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


def format_list_marker(style: str, number: int) -> str:
    """Return an item's marker, falling back to decimal if `number` is out of range for `style`."""
    if style in ("disc", "circle", "square"):
        return "- "
    if style == "none":
        return "  "
    if style.endswith(("alpha", "latin")) and number > 0:
        label = _to_alphabetic(number)
    elif style.endswith("roman") and 0 < number < 4000:
        label = _to_roman(number)
    else:
        label = f"{number:02}" if style == "decimal-leading-zero" else str(number)
    return f"{label.upper() if style.startswith('upper') else label}. "


def _to_alphabetic(number: int) -> str:
    result = ""
    while number:
        number, remainder = divmod(number - 1, len(ascii_lowercase))
        result = ascii_lowercase[remainder] + result
    return result


def _to_roman(number: int) -> str:
    result = ""
    for numeral, value in ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        result += numeral * count
    return result
