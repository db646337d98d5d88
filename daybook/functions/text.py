"""String helpers for tokenization, delimited lists and column names."""

import re
from collections.abc import Collection, Iterable
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{N}]"
_SEPARATOR = r"[^\p{L}\p{N}]"


def quoted(name: str) -> str:
    """Quote a column name as an identifier, handling dots and backticks in feed field names."""
    return "`" + name.replace("`", "``") + "`"


def column_names(
    fields: Iterable[str], taken: Iterable[str], stored: Collection[str] = ()
) -> dict[str, str]:
    """Map each feed field to a column name, keeping the original name unless it collides.

    Spark column names are case-insensitive, while JSON keys are case-sensitive. A colliding or
    empty name gets a hash suffix derived only from that name. Names in `taken` are reserved for
    other columns; a name in `stored` can only be used by the field that matches it exactly.
    """
    reserved = {"", *(name.lower() for name in taken)}
    used = reserved | {name.lower() for name in stored}
    names = {}
    for field in sorted(fields, key=lambda name: (name.lower(), name.swapcase())):
        is_available = field.lower() not in (reserved if field in stored else used)
        has_hash_suffix = (
            _add_hash_suffix(field.rpartition("_")[0]).lower() == field.lower()
        )
        names[field] = (
            field if is_available and not has_hash_suffix else _add_hash_suffix(field)
        )
        used.add(names[field].lower())
    return names


def _add_hash_suffix(field: str) -> str:
    return f"{field}_{sha256(field.encode()).hexdigest()[:8]}"


def tokenize_term(term: str) -> list[str]:
    """Split a search term into alphanumeric tokens."""
    tokens = re.findall(r"[^\W_]+", term)
    if not tokens:
        raise ValueError(f"The search term {term!r} has no letters or digits.")
    return tokens


def count_phrase(text: Column, term: str) -> Column:
    """Count whole-word occurrences of the phrase `term` in `text`, ignoring ASCII case.

    The pattern uses a lookahead so that overlapping matches are all counted.
    """
    phrase = f"{_SEPARATOR}++".join(tokenize_term(term))
    pattern = rf"(?i)(?:\A|{_SEPARATOR})(?={phrase}(?!{_WORD_CHARACTER}))"
    return F.regexp_count(text, F.lit(pattern))


def tokenize_lowercase(text: Column) -> Column:
    """Split `text` into lowercase alphabetic tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def split_distinct_items(text: Column, separator: str = ";") -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, re.escape(separator)), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))
