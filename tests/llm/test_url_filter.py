"""Tests for URL filtering rules and trust propagation over links. All hosts are fictional."""

import random
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from daybook.llm import queries, queries_sql
from daybook.llm.link_graph import propagate_trust
from daybook.llm.tables import read_corpus
from daybook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from daybook.session import scratch, new_work_path
from tests.builders import bag
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    collect_by_id,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def assert_verdicts_match_reference(verdicts_df, urls):
    for page_id, (*actual, verdict) in collect_by_id(
        verdicts_df, "host", "path", "rule", "verdict", key="page_id"
    ).items():
        *expected, rule_verdict = reference_verdict(urls.pop(page_id))
        assert actual == expected and verdict in (
            [rule_verdict] if rule_verdict else [ALLOW, BLOCK]
        )
    assert not urls


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/x?/#",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ]
    urls += [
        "a://É.com/de/\nb://c",
        "http://example.org/en/12",
        "http://com?/fr/",
        "x://com#/fr/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://a.com/fr/" + "x" * 100_000,
        "http://a.com/fr/",
    ]
    rows = [
        (page_id, url, None if page_id % 2 else "") for page_id, url in enumerate(urls)
    ]
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "host", "rule", "verdict", "trust"
    )
    verdicts_df = filter_urls(pages, queries.URL_RULES)
    assert_verdicts_match_reference(verdicts_df, dict(enumerate(urls)))
    assert bag(verdicts_df.filter("host = ''"), "trust", "distrust", "verdict") == {
        (0, 0, ALLOW): 4
    }
    assert_extra_columns_preserved(verdicts_df)
    assert filter_urls(pages.limit(0), []).collect() == []


def test_links_propagate_distrust_backwards_and_trust_forwards(spark):
    html_by_host = {
        "good.test": '<a href="https://forum.test/">',
        "bad.test": '<a href="https://victim.test/">',
        "forum.test": "<A class=x HREF=//worse.test>",
        "farm.test": "<p>" * 50_000
        + "<a href='http://BAD.test/x'><a href='http://bad.test/y'>",
        "feeder.test": '<a href="http://farm.test"><a href="/own">',
        "careful.test": '<a href="//bad.test" rel="external nofollow"><a data-href="//bad.test">',
        "victim.test": None,
        "worse.test": "",
    }
    rows = [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(ALLOW, "worse.test")]
    rules += [UrlRule(BLOCK, "bad.test"), UrlRule(BLOCK, "worse.test")]
    verdicts_df = filter_urls(table(spark, PAGE_SCHEMA, rows * 2), rules)
    blocked_hosts = {"bad.test", "worse.test", "farm.test", "feeder.test"}
    assert bag(verdicts_df, "host", "verdict") == {
        (h, BLOCK if h in blocked_hosts else ALLOW): 2 for h in html_by_host
    }


def test_unlinked_seed_hosts_do_not_affect_scores_or_verdicts(spark):
    chain = ["bad.test", "farm.test", "feeder.test", "far.test", "farthest.test"]
    rows = [(0, "http://bad.test/", None)]
    rows += [
        (0, f"http://{host}/", f'<a href="//{target}">')
        for target, host in pairwise(chain)
    ]
    unlinked = [(1, f"http://host{i}.org/", None) for i in range(5_000)]
    rules = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "org")]
    expected = {host: (round(0.85**hops, 9), BLOCK) for hops, host in enumerate(chain)}
    for pages in (rows, rows + unlinked):
        verdicts_df = filter_urls(table(spark, PAGE_SCHEMA, pages), rules).filter(
            "page_id = 0"
        )
        assert collect_by_id(verdicts_df, "distrust", "verdict", key="host") == expected


def test_blocks_link_farms_of_any_size_and_tolerates_single_bad_link(spark):
    sizes = 0, 2, 10, 1_000
    farm_links = {
        f"{n}.farm{size}.test": [f"{size}.bad"] for size in sizes for n in range(size)
    }
    farm_links |= {
        f"{n}.ring.test": ["0.bad", f"{(n + 1) % 50}.ring.test"] for n in range(50)
    }
    allowed_host_links = {
        "hub.good": ["cited.test"],
        "cited.test": ["0.bad"],
        "careless.good": ["0.bad"],
        "directory.test": ["0.bad", *(f"{n}.other.test" for n in range(9))],
    }
    rows = [
        (
            0,
            f"http://{host}{path}",
            "".join(f'<a href="//{target}">' for target in targets),
        )
        for host, targets in (
            farm_links | allowed_host_links | {f"{n}.bad": [] for n in sizes}
        ).items()
        for path in ("/", "/ruled/")
    ]
    rules = [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "good", "/ruled/")]
    verdicts_df = filter_urls(table(spark, PAGE_SCHEMA, rows), rules).filter(
        "rule IS NULL"
    )
    assert collect_by_id(verdicts_df, "verdict", key="host") == {
        **dict.fromkeys(farm_links, BLOCK),
        **dict.fromkeys(allowed_host_links, ALLOW),
    }
    assert set(bag(verdicts_df.filter("host LIKE '%farm%'"), "distrust")) == {(0.85,)}


def test_accepts_large_rules_dataframe(spark):
    generated_rules_df = spark.range(200_000).selectExpr(
        "'block' AS verdict",
        "if(id % 2 = 0, 'Files.test', id || '.test') AS host",
        "if(id % 2 = 0, '/' || id || '/', '') AS path",
    )
    edge_cases = [
        (ALLOW, "files.test", "/4/ok"),
        (ALLOW, "files.test", "/4/"),
        (BLOCK, None, "/"),
    ]
    edge_cases += [("perhaps", "files.test", "/5/"), (BLOCK, "files.test", None)]
    expected = {
        "a.files.test/4/x": ("files.test/4/", BLOCK),
        "files.test/4/okay": ("files.test/4/ok", ALLOW),
        "b.files.test/5/": (None, ALLOW),
        "." * 100_000 + "7.test": ("7.test", BLOCK),
        "8.test/": (None, ALLOW),
    }
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://{url}", None) for n, url in enumerate(expected)],
    )
    rules_df = generated_rules_df.union(
        table(spark, "verdict string, host string, path string", edge_cases * 2)
    )
    verdicts_df = filter_urls(pages, rules_df)
    assert collect_by_id(verdicts_df, "rule", "verdict", key="page_id") == dict(
        enumerate(expected.values())
    )


def test_propagation_avoids_edge_shuffle_and_bucket_skew(
    spark, configure, written_plans
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 19}
    )
    links = spark.range(1, 20_000).selectExpr("id AS source", "0L AS target")
    seeds = table(spark, "host long, trust double, distrust double", [(0, 0.0, 1.0)])
    with scratch(spark):
        scores = bag(propagate_trust(seeds, links, slice_arcs=100), "distrust")
        bucket_files = Path(new_work_path(spark, "")).parent.glob("arcs-*/*.parquet")
        sizes = [pq.read_metadata(path).num_rows for path in bucket_files]
    assert scores == {(1,): 1, (0.85,): 19_999} and max(sizes) < 2 * np.mean(
        sizes
    ) <= sum(sizes)
    (iteration_plan,) = (plan for plan in written_plans if "Bucketed: true" in plan)
    assert (
        iteration_plan.count("Exchange hashpartitioning(key")
        == iteration_plan.count("Bucketed: true")
        == 2
    )
    assert not any(
        entry.name.startswith("arcs") for entry in spark.catalog.listTables()
    )


@pytest.mark.parametrize("slice_arcs", [100, 2])
def test_scores_match_linear_system_solution(spark, slice_arcs):
    rng, n_hosts, damping = random.Random(11), 30, 0.3
    links = {(rng.randrange(n_hosts), rng.randrange(n_hosts)) for _ in range(70)}
    links |= {(host, 0) for host in range(n_hosts // 2)}
    seeds = np.array(
        [(rng.random() < 0.2, rng.random() / 2) for _ in range(n_hosts)], float
    )
    scores_df = propagate_trust(
        table(
            spark,
            "host long, trust double, distrust double",
            [(h, *s) for h, s in enumerate(seeds.tolist())],
        ),
        table(spark, "source long, target long", links),
        damping,
        tolerance=1e-4,
        slice_arcs=slice_arcs,
    )
    actual = collect_by_id(scores_df, "trust", "distrust", key="host")
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[*zip(*links)] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True).clip(min=1)
    unseeded_weight = (1 - seeds.sum(axis=1, keepdims=True)).clip(min=0)
    for column, propagation_matrix in enumerate(
        (transitions.T, unseeded_weight * transitions)
    ):
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * propagation_matrix, seeds[:, column]
        )
        assert [actual[host][column] for host in range(n_hosts)] == pytest.approx(
            expected, abs=1e-3
        )


def test_verdicts_match_reference_on_sample_pages(spark, sample_folder):
    urls = collect_by_id(
        read_corpus(spark, sample_folder, "pages"), "url", key="page_id"
    )
    verdicts_df = queries.url_verdicts(spark, sample_folder)
    assert_verdicts_match_reference(verdicts_df, urls)
    assert_matches_corpus_sql(
        verdicts_df, queries_sql.UNLINKED_URL_VERDICTS, sample_folder, "pages"
    )
