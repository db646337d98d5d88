"""Tests for secret scanning against plain regex matching. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries, queries_sql, trigrams
from daybook.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from daybook.llm.tables import read_corpus
from daybook.llm.trigram_store import TrigramStore
from daybook.operators import joins
from tests.builders import bag, get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    make_documents,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *["password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "toKen", "ſecret"],
    *[
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "short",
        "longer_value",
        HEX,
        HEX[:31],
    ],
    *["AKIA", "ABCDEFGH1234", "ghp_" + "x" * 36, "xoxb-1234567890", "AIza" + "y" * 35],
    *[
        "sk_live_" + "z" * 16,
        "eyJabcdefgh.eyJabcdefgh.abcdefgh",
        "https://user:hunter2@host",
    ],
    "-----BEGIN PRIVATE KEY-----\n" + "QUJD" * 10 + "\n-----END",
]


def reference_spans(text, rules=RULES):
    spans = [
        (match.start(rule.group), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def matches_query(query, text):
    term_matches = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if not trigrams.build_trigram_query(rule.pattern)
    ] == ["hex"]
    assert trigrams.build_trigram_query("AKIA.").trigrams() == {"aki", "kia"}
    assert (
        trigrams.build_trigram_query("abcd|x")
        is trigrams.build_trigram_query("(abcd)*x")
        is None
    )
    assert not matches_query(
        trigrams.build_trigram_query(RULES[0].pattern), "pass a key to ken"
    )
    with pytest.raises(ValueError, match="empty text"):
        Rule("anything", "a*")


REGEX_ATOMS = st.sampled_from(
    ["a", "bc", "Abc", "[ab]", "[^a]", ".", r"\d", "é", "[a-c]"]
)
PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    query = trigrams.build_trigram_query(pattern)
    assert query is None or matches_query(query, text.lower())


def test_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)]
    texts += [None, "", "token:token: abcdefghij", f"token={HEX}", f"é {HEX} " * 20_000]
    scanned_df = scan_secrets(make_documents(spark, texts))
    actual = collect_by_id(redact_secrets(scanned_df), "secrets", "text")
    for doc_id, text in enumerate(texts):
        spans, parts, redacted_end = reference_spans(text), [], 0
        for span in spans:
            if not parts or span["start"] >= redacted_end:
                parts += [text[redacted_end : span["start"]], "[SECRET]"]
            redacted_end = max(redacted_end, span["end"])
        assert actual[doc_id] == (spans, text and "".join(parts) + text[redacted_end:])
    assert {span["kind"] for spans, _ in actual.values() for span in spans} == {
        r.kind for r in RULES
    }
    assert "Python" not in get_physical_plan(scanned_df)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_handles_edge_case_ids_and_conflicting_columns(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast)
    ids = [None, None, 0, 7, 7, -1, -(2**63), 2**63 - 1]
    rows = [(doc_id, text) for doc_id in ids for text in ("clean", "secret: 12345678")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "secrets"
    )
    scanned_df = scan_secrets(docs)
    counts = bag(scanned_df.selectExpr("text", "size(secrets)"))
    assert counts == {("clean", 0): len(ids), ("secret: 12345678", 1): len(ids)}
    assert_extra_columns_preserved(scanned_df)
    assert redact_secrets(scan_secrets(docs.limit(0))).count() == 0
    assert scan_secrets(docs, [Rule("digits", r"\d+")]).filter(
        "size(secrets) = 1"
    ).count() == len(ids)


def test_index_prunes_candidates_and_sample_spans_match_reference(spark, sample_folder):
    docs = read_corpus(spark, sample_folder, "documents")
    texts = collect_by_id(docs, "text")
    query = trigrams.build_trigram_query(RULES[0].pattern)
    blocks_df = trigrams.search_index(
        trigrams.build_index(docs, query.trigrams(), "doc_id", "text"), [query]
    )
    assert (
        0
        < blocks_df.selectExpr("sum(bit_count(candidates[0]))").first()[0]
        < len(texts) / 10
    )

    actual = collect_by_id(
        queries.secret_spans(spark, sample_folder), "n_assign", "n_hex", "base_sha256"
    )
    for doc_id, text in texts.items():
        spans = reference_spans(text, RULES[:3])
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        counts = serialized.count("assign"), serialized.count("hex")
        assert actual[doc_id] == (*counts, sha256(serialized.encode()).hexdigest())


def test_new_rule_reuses_stored_index_and_reads_only_candidate_files(
    spark, tmp_path, written_plans
):
    corpus_path = f"{tmp_path}/a corpus"
    rule = Rule("voucher", r"VCH-[0-9]{6}")

    def write_partition(partition, *texts):
        docs = with_conflicting_columns(
            make_documents(spark, texts), "secrets", "file", "path"
        )
        docs.coalesce(1).write.mode("overwrite").parquet(
            f"{corpus_path}/shelf={partition}"
        )

    def search(*rules):
        written_plans.clear()
        secrets_df = find_secrets(
            TrigramStore(spark, corpus_path, f"{tmp_path}/index"), rules
        )
        return secrets_df, sum("regexp_extract_all" in plan for plan in written_plans)

    write_partition(0)
    assert search(rule)[0].collect() == []
    write_partition(1, None, "", "plain", "token = abcdefgh")
    write_partition(
        2, *["plain"] * 70, "vch-123456", *["é " * 100_000 + "VCH-123456"] * 2
    )
    secrets_df, n_builds = search(RULES[0])
    assert bag(secrets_df, "shelf", "doc_id") == {(1, 3): 1} and n_builds == 1

    secrets_df, n_builds = search(rule)
    assert n_builds == 0 and not any(
        "shelf=1" in path for path in secrets_df.inputFiles()
    )
    span = {"kind": "voucher", "start": 200_000, "end": 200_010}
    assert collect_by_id(secrets_df, "secrets") == {71: [span], 72: [span]}
    assert_extra_columns_preserved(secrets_df)

    write_partition(2, "VCH-000000", "7")
    secrets_df, n_builds = search(rule, Rule("digit", "[7]"))
    assert (
        bag(secrets_df, "shelf", "doc_id") == {(2, 0): 1, (2, 1): 1} and n_builds == 1
    )


def test_stored_index_finds_all_secrets_in_sample_documents(spark, sample_folder):
    texts = collect_by_id(read_corpus(spark, sample_folder, "documents"), "text")
    rules = [rule for rule in RULES if rule.kind != "hex"]
    assert bag(queries.indexed_secrets(spark, sample_folder)) == {
        (doc_id, *span.values()): 1
        for doc_id, text in texts.items()
        for span in reference_spans(text, rules)
    }


def test_stored_index_matches_sql_for_base_rules(spark, sample_folder, tmp_path):
    store = TrigramStore(spark, f"{sample_folder}/documents.parquet", str(tmp_path))
    secrets_df = find_secrets(store, RULES[:3]).selectExpr("doc_id", "inline(secrets)")
    assert_matches_corpus_sql(
        secrets_df, queries_sql.BASE_SECRETS, sample_folder, "documents"
    )
