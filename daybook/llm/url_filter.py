"""URL filtering by allow/block rules, falling back to host scores from the link graph.

The rules table can be any size. URLs are matched to it with equi-joins on host suffixes and path
prefixes. Hosts with allowed and blocked pages then seed the trust and distrust scores, which
`link_graph` propagates along the links between hosts.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import join_lookup, with_struct_fields
from daybook.llm.link_graph import SCORES, propagate_trust
from daybook.operators.joins import join_per_key
from daybook.schema import STRING, build_schema
from daybook.session import materialize, small_frame

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = build_schema(verdict=STRING, host=STRING, path=STRING)

_URL = r"://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)[^<>]*"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*(?:"[^"]*|'[^']*|)\b(?:nofollow|sponsored|ugc)\b"""
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Allow/block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule],
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.2,
    min_trust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, host scores and a `verdict` to `pages`.

    A `rules` DataFrame has the columns of `UrlRule`; rows with a null or an unknown verdict are
    ignored. The longest matching rule applies, with ties going to the block rule. An unmatched page
    is blocked if its host's `distrust` is at least `threshold` and its `trust` is below
    `min_trust`. Each host is seeded with the fractions of its pages that the rules allow and block.
    With the defaults, a host with no trust is therefore blocked once a quarter of the hosts it
    links to are blocked.

    A URL that is null or lacks `://` gets an empty host and path, scores 0 and is allowed. Null or
    empty HTML has no links, and long pages are not truncated. Duplicate rows get the same verdict.
    """
    if not isinstance(rules, DataFrame):
        rules = small_frame(pages.sparkSession, rules, RULE_SCHEMA)
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL, group)
        for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, F.struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    valid_pages = parsed.filter(F.col("host") != "")
    rule_matches = materialize(
        _match_rules(valid_pages.groupBy("host", "path").count(), rules)
    )

    def page_fraction(verdict: str) -> Column:
        n_pages = F.sum(
            F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0)
        )
        return n_pages / F.sum("count")

    seeds = rule_matches.groupBy("host").agg(
        page_fraction(ALLOW).alias("trust"), page_fraction(BLOCK).alias("distrust")
    )
    scores = propagate_trust(
        seeds, extract_host_links(valid_pages, html_col), damping, tolerance
    )
    join_key = F.struct("host", "path")
    lookup = join_per_key(rule_matches, scores, ["host"])
    lookup = lookup.select(join_key.alias("key"), "rule", "verdict", *SCORES).hint(
        "shuffle_hash"
    )

    trust, distrust = (F.coalesce(score, F.lit(0.0)) for score in SCORES)
    graph_verdict = F.when(
        (distrust >= threshold) & (trust < min_trust), BLOCK
    ).otherwise(ALLOW)
    return join_lookup(parsed, join_key, lookup).withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": F.coalesce("verdict", graph_verdict),
        }
    )


def extract_host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Return distinct `source`-to-`target` host links, excluding self-links and `nofollow` ones."""
    anchors = F.regexp_extract_all(html_col, F.lit(_LINK), 0)
    followable = F.filter(anchors, lambda anchor: ~anchor.rlike(_NOFOLLOW_REL))
    targets = F.transform(
        followable, lambda anchor: _ascii_lower(F.regexp_extract(anchor, _LINK, 1))
    )
    return (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` to each `host` and `path`, or nulls.

    Only path prefixes with the same length as one of the domain's rules are looked up, so a URL
    needs just a few lookups even if its domain has millions of rules.
    """
    rules = (
        rules.select(_ascii_lower(F.col("host")), "path", "verdict")
        .toDF("domain", "start", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    max_labels = rules.agg(F.coalesce(F.max(_n_labels("domain")), F.lit(1))).first()[0]
    n_labels = F.sequence(F.lit(1), F.least(_n_labels("host"), F.lit(max_labels)))
    suffixes = F.transform(
        n_labels,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    by_domain = urls.withColumn("domain", F.explode(suffixes))
    by_prefix = (
        join_per_key(by_domain, prefix_lengths, ["domain"], "left")
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("start", F.left("path", F.col("length")))
    )
    rule = F.concat("domain", "start").alias("rule")
    priority = F.when(
        F.col("verdict").isNotNull(), F.struct(F.length(rule), "verdict", rule)
    )
    candidates = join_per_key(by_prefix, rules, ["domain", "start"], "left")
    best_matches = candidates.groupBy(*urls.columns).agg(F.max(priority).alias("best"))
    return best_matches.select(*urls.columns, "best.rule", "best.verdict")


def _n_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1
