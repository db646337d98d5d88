"""Detect and redact credentials using only built-in DataFrame functions.

Each rule's regex is compiled into a Boolean query over a trigram index of the documents, and the
regex itself runs only on the candidates that the query returns. A rule with no required trigrams
runs on every text. `scan_secrets` indexes only the trigrams its rules need, while `find_secrets`
uses a persisted index of all trigrams that can be reused for new rules.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import trigrams
from daybook.llm.columns import let, join_lookup, temp_column_name
from daybook.llm.trigram_store import TrigramStore
from daybook.operators import joins
from daybook.session import materialize

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. `pattern` must behave the same in Python and Java.

    The secret is captured by `group` (0 for the whole match), which must end where the match ends.
    Matches are leftmost and non-overlapping. Secrets under `min_length` characters are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if trigrams.min_match_length(self.pattern) == 0:
            raise ValueError(f"The rule {self.kind} matches the empty text.")


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
    Rule(
        "private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])", 1, 32
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in the full text.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order; spans of different kinds may overlap. Null or empty text has no spans.
    `id_col` must be an integer column. Null or duplicate ids only produce extra candidates, so
    every row still gets exactly its own spans.
    """
    queries = _queries(rules)
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    index = trigrams.build_index(docs, query_trigrams, id_col, text_col)
    blocks = trigrams.search_index(index, list(queries.values()))
    flags_col = temp_column_name()
    join_key = trigrams.posting_id(F.col(id_col))
    candidates = materialize(trigrams.candidate_ids(blocks).toDF("key", flags_col))

    if (n_candidates := candidates.count()) <= joins.MAX_BROADCAST_KEYS:
        flagged = join_lookup(docs, join_key, F.broadcast(candidates))
    else:
        might_match = joins.might_be_in_keys(
            join_key, candidates.select("key"), n_candidates
        )
        joined = join_lookup(
            docs.filter(might_match), join_key, candidates.hint("shuffle_hash")
        )
        flagged = joined.union(
            docs.filter(~might_match).withColumn(flags_col, F.lit(None))
        )
    return _verify_candidates(flagged, rules, text_col, flags_col)


def find_secrets(store: TrigramStore, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the stored documents that contain secrets, with `secrets` as in `scan_secrets`.

    Reads only files that contain a candidate, unless a rule has no required trigrams. Null and
    empty texts never match. Duplicate rows and all columns are preserved.
    """
    queries = _queries(rules)
    flags_col = temp_column_name()
    flagged = store.search(
        list(queries.values()), flags_col, everything=set(queries) != set(rules)
    )
    # Pass the spans through a generator so that Spark does not recompute them for the filter.
    secrets = F.explode(F.array("secrets"))
    scanned = _verify_candidates(flagged, rules, store.text, flags_col).withColumn(
        "secrets", secrets
    )
    return scanned.filter(F.size("secrets") > 0)


def redact_secrets(
    scanned: DataFrame, text_col: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans found by `scan_secrets` with `mask`, merging overlapping spans.

    Text without secrets, including null text, is left unchanged.
    """
    secrets = F.col("secrets")

    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.transform(F.sequence(start, end - 1), lambda i: chars[i])
            return F.when(start < end, F.array_join(segment, "")).otherwise("")

        def redact_through_span(span: Column, index: Column) -> Column:
            prev_end = F.when(index == 0, 0).otherwise(max_ends[index - 1])
            needs_mask = (index == 0) | (span.start >= prev_end)
            return F.when(
                needs_mask, F.concat(slice_text(prev_end, span.start), F.lit(mask))
            )

        prefix = F.array_join(F.transform(secrets, redact_through_span), "")
        return F.concat(prefix, slice_text(F.element_at(max_ends, -1), F.size(chars)))

    max_ends = _prefix_scan(secrets["end"], F.greatest)
    redacted = let(
        F.split(text_col, ""),
        lambda chars: let(max_ends, lambda ends: redact(chars, ends)),
    )
    return scanned.withColumn(
        text_col, F.when(F.size(secrets) > 0, redacted).otherwise(F.col(text_col))
    )


def _queries(rules: Sequence[Rule]) -> dict[Rule, trigrams.Query]:
    return {
        rule: query
        for rule in rules
        if (query := trigrams.build_trigram_query(rule.pattern))
    }


def _verify_candidates(
    flagged: DataFrame, rules: Sequence[Rule], text_col: str, flags_col: str
) -> DataFrame:
    """Run each rule's regex on its candidate rows and replace `flags_col` with `secrets`.

    `flags_col` indicates which of the trigram queries from `_queries` each row matches.
    """
    indexed_rules = list(_queries(rules))
    rule_spans = []
    for rule_index, rule in enumerate(rules):
        is_candidate = F.col(text_col).isNotNull()
        if rule in indexed_rules:
            is_candidate &= F.col(flags_col)[indexed_rules.index(rule)]
        rule_spans.append(
            F.when(is_candidate, _find_rule_spans(F.col(text_col), rule, rule_index))
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    secrets = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    )
    return flagged.withColumn("secrets", secrets.cast(SPANS_TYPE)).drop(flags_col)


def _find_rule_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans that `rule` matches in `text`, or null if there is no match.

    Spark returns matched strings but not their offsets. Splitting on the same regex gives the gaps
    between matches, and the running sum of gap and match lengths gives each match's end offset.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            _prefix_scan(lengths, lambda a, b: a + b),
            (
                F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
                if rule.group
                else matches
            ),
            lambda end, secret: F.struct(
                (end - F.length(secret)).alias("start"),
                F.lit(rule_index).alias("order"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        valid_spans = F.filter(
            spans, lambda span: span.end - span.start >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans)

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum in O(log n) passes.

    `values` must be a non-empty array of non-negative integers.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")),
            array,
            apply_scan_step,
        ),
    )
