"""Trigram inverted index, and translation of regular expressions into Boolean index queries.

A text can only match a regex if it contains the trigrams required by every match (Cox, "Regular
Expression Matching with a Trigram Index", 2012). Trigrams are lowercase ASCII, so one index serves
both case-sensitive and case-insensitive rules.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subexpression is expanded into literals only if it matches at most this many strings.
MAX_LITERAL_EXPANSIONS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """AND of `terms` if `needs_all`, otherwise OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def evaluate(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given one block's trigram-to-bitmap map."""
        bitmaps = (
            (
                F.coalesce(postings[term], F.lit(0))
                if isinstance(term, str)
                else term.evaluate(postings)
            )
            for term in self.terms
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query that every match of `pattern` satisfies, or None if no trigram is required."""
    return _build_sequence_query(syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    return syntax.parse(pattern).getwidth()[0]


def posting_id(doc_id: Column) -> Column:
    """Cast the document ID to long, mapping null to 0."""
    return F.coalesce(doc_id.cast("long"), F.lit(0))


def posting_block(doc_id: Column) -> Column:
    """Return the document's block number. Each posting bitmap covers 64 consecutive IDs."""
    return F.shiftright(posting_id(doc_id), 6)


def posting_bitmask(doc_id: Column) -> Column:
    bit_offset = posting_id(doc_id).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def build_index(
    docs: DataFrame, trigrams: Iterable[str], id_col: str, text_col: str
) -> DataFrame:
    """Build postings for the given trigrams, with columns `trigram`, `block` and `bitmap`.

    Each task partially aggregates its documents into bitmaps before the shuffle, and a posting list
    has one row per block, so a trigram that occurs in every document does not become a hot key.
    """
    lowercased = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    query_trigrams = F.array(*map(F.lit, sorted(trigrams))).cast("array<string>")
    doc_trigrams = F.filter(
        query_trigrams, lambda trigram: F.col("text").contains(trigram)
    )
    return (
        lowercased.select("id", F.explode(doc_trigrams).alias("trigram"))
        .groupBy("trigram", posting_block(F.col("id")).alias("block"))
        .agg(F.bit_or(posting_bitmask(F.col("id"))).alias("bitmap"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that contains a candidate, with one bitmap per query in `candidates`."""
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    candidates = F.array(*(query.evaluate(F.col("postings")) for query in queries))
    return (
        index.groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", candidates.cast("array<long>").alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def candidate_ids(blocks: DataFrame) -> DataFrame:
    """Explode `search_index` output into one row per candidate `id`, with per-query `flags`."""
    first_id = F.shiftleft("block", 6)
    flags = F.transform(
        "candidates",
        lambda bitmap: bitmap.bitwiseAND(posting_bitmask(F.col("id"))) != 0,
    )
    return (
        blocks.withColumn("id", F.explode(F.sequence(first_id, first_id + 63)))
        .select("id", flags.alias("flags"))
        .filter(F.array_contains("flags", True))
    )


def _build_sequence_query(sequence: Iterable[tuple]) -> Query | None:
    """Build the query for a concatenation: the AND of its literal runs and other subexpressions."""
    clauses, literal_run = [], {""}
    for opcode, operand in sequence:
        literals = _expand_literals([(opcode, operand)])
        if literals and len(literal_run) * len(literals) <= MAX_LITERAL_EXPANSIONS:
            literal_run = {
                prefix + suffix for prefix in literal_run for suffix in literals
            }
            continue
        clauses.append(_build_literals_query(literal_run))
        literal_run = literals or {""}
        if literals:
            continue
        if opcode is syntax.SUBPATTERN:
            clauses.append(_build_sequence_query(operand[-1]))
        elif opcode is syntax.BRANCH:
            clauses.append(
                _combine_queries(False, map(_build_sequence_query, operand[1]))
            )
        elif opcode in _REPEAT_OPCODES and operand[0] > 0:
            clauses.append(_build_sequence_query(operand[2]))
    return _combine_queries(True, [*clauses, _build_literals_query(literal_run)])


def _expand_literals(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all lowercased matches of `sequence`, or None unless they form a small ASCII set."""
    literals = {""}
    for opcode, operand in sequence:
        if opcode is syntax.LITERAL:
            options = [{chr(operand).lower()} if operand < 128 else None]
        elif opcode is syntax.RANGE and operand[1] < 128:
            options = [
                {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
            ]
        elif opcode is syntax.IN:
            options = [_expand_literals([member]) for member in operand]
        elif opcode is syntax.SUBPATTERN:
            options = [_expand_literals(operand[-1])]
        elif opcode is syntax.BRANCH:
            options = [_expand_literals(branch) for branch in operand[1]]
        elif opcode in _REPEAT_OPCODES and operand[1] <= 3:
            min_count, max_count, body = operand
            options = [
                _expand_literals(list(body) * count)
                for count in range(min_count, max_count + 1)
            ]
        else:
            return None
        if None in options:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for option in options
            for suffix in option
        }
        if len(literals) > MAX_LITERAL_EXPANSIONS:
            return None
    return literals


def _build_literals_query(literals: set[str]) -> Query | None:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(literals)
    )
    return _combine_queries(
        False, (_combine_queries(True, trigrams) for trigrams in trigram_lists)
    )


def _combine_queries(
    needs_all: bool, terms: Iterable[Query | str | None]
) -> Query | None:
    """Combine terms with AND or OR.

    None matches everything, so it is dropped from an AND and turns an OR into None.
    """
    terms = list(dict.fromkeys(terms))
    if None in terms and not needs_all:
        return None
    terms = [term for term in terms if term is not None]
    if len(terms) == 1 and isinstance(terms[0], Query):
        return terms[0]
    return Query(needs_all, tuple(terms)) if terms else None
