"""URL filtering with allow/block rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along outgoing links (TrustRank; Gyöngyi et al., 2004). Distrust
propagates from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and Raj,
2006). Both are personalised PageRank over the host graph, computed with joins, so the graph is
never collected to the driver.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from trainyard.llm.texts import column
from trainyard.operators.joins import join_lookup
from trainyard.scratch import materialize, materialize_with_totals

ALLOW, BLOCK = "allow", "block"

_SCORE_TYPES = ["trust", "distrust"]
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# HTML comments and scripts are matched only so that links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    id_col: str = "page_id",
) -> DataFrame:
    """Allow or block each page's ``url``, building the host graph from the links in ``html``.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and
    ``distrust``. The longest matching rule applies; ties go to the longer host, then to the
    blocking rule. If no rule matches, a page is blocked when its host's distrust exceeds its trust
    by at least ``threshold`` before or after propagation, so links cannot unblock a blocked seed.

    A host's initial trust and distrust are the fractions of its pages that rules allow and block.
    A hostname containing one of ``blocked_words`` gets an initial distrust of 1. ``seeds`` may
    supply additional ``host``, ``trust`` and ``distrust`` rows; the maximum per host is used.

    A null URL, or one without ``://``, has an empty host and path, is excluded from the graph and
    is allowed. Null or empty HTML has no links, and HTML is scanned in full regardless of length.
    Duplicate rows are classified and counted individually. Other columns are ignored, and empty
    input produces an empty result.
    """
    host, path = split_url(col("url"))
    parsed_urls = pages.select(
        column(id_col).alias("id"), host.alias("host"), path.alias("path")
    )
    rule_matches = parsed_urls.withColumn("match", _match_longest_rule(rules)).select(
        "*", "match.*"
    )
    seed_scores = _compute_seed_scores(rule_matches, blocked_words)
    if seeds is not None:
        seed_scores = seed_scores.unionByName(seeds.select("host", "trust", "distrust"))
    seed_scores = materialize(
        seed_scores.groupBy("host").agg(
            *(F.max(kind).alias(kind) for kind in _SCORE_TYPES)
        )
    )
    is_distrusted = zeroifnull("distrust") - zeroifnull("trust") >= threshold
    scores = propagate_trust_scores(
        build_host_graph(pages), seed_scores, damping, tolerance
    )
    scores = scores.join(
        seed_scores.select("host", is_distrusted.alias("is_listed")), "host", "left"
    )
    scored_pages = join_lookup(rule_matches, scores, ["host"]).fillna(0.0, _SCORE_TYPES)
    graph_verdict = when(is_distrusted | col("is_listed"), BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", graph_verdict).alias("verdict")
    page_id = col("id").alias(id_col)
    return scored_pages.select(
        page_id, "host", "path", "rule", verdict, "trust", "distrust"
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Count the pages (``weight``) on each ``source`` host linking to each other ``target`` host."""
    targets = transform(regexp_extract_all("html", lit(_LINK_PATTERN), 1), _lower_ascii)
    source_pages = pages.select(split_url(col("url"))[0].alias("source"), "html")
    links = source_pages.select(
        "source", explode(array_distinct(targets)).alias("target")
    )
    source, target = col("source"), col("target")
    cross_host_links = links.filter(
        (source != "") & (target != "") & (source != target)
    )
    return cross_host_links.groupBy("source", "target").agg(count("*").alias("weight"))


def propagate_trust_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    Each score is proportional to personalised PageRank, scaled so that a seed without links keeps
    its own weight. This makes thresholds independent of graph size. Each iteration propagates only
    the mass received in the previous one, and the loop stops once all remaining iterations could
    add at most ``tolerance`` to any score, regardless of the number of seeds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1), and tolerance above 0")
    transitions = materialize(
        _compute_transition_weights(materialize(links.filter(col("weight") > 0)))
    )
    mass_aggs = {
        kind: F.sum(when(col("kind") == kind, col("mass"))) for kind in _SCORE_TYPES
    }
    seed_weights = seeds.unpivot("host", _SCORE_TYPES, "kind", "mass").filter(
        col("mass") > 0
    )
    initial_mass = seed_weights.groupBy("kind", "host").agg(
        F.max("mass").cast("double").alias("mass")
    )
    frontier, frontier_mass = materialize_with_totals(initial_mass, **mass_aggs)
    frontiers = [frontier]
    # Bound the frontier's total mass, not its maximum: many small values can add up at one host.
    while any(
        (frontier_mass[kind] or 0) * damping / (1 - damping) > tolerance
        for kind in _SCORE_TYPES
    ):
        propagated_mass = F.sum(col("mass") * col("share") * damping).alias("mass")
        contributions = transitions.join(frontier, ["kind", "host"]).groupBy(
            "kind", col("to").alias("host")
        )
        frontier, frontier_mass = materialize_with_totals(
            contributions.agg(propagated_mass), **mass_aggs
        )
        frontiers.append(frontier)
    score_aggs = [
        coalesce(total, lit(0.0)).alias(kind) for kind, total in mass_aggs.items()
    ]
    return (
        functools.reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(*score_aggs)
    )


def _compute_transition_weights(links: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from ``host`` to ``to`` per score ``kind``."""

    def make_edge(kind: str, from_col: str, to_col: str) -> Column:
        return struct(
            lit(kind).alias("kind"),
            col(from_col).alias("host"),
            col(to_col).alias("to"),
        )

    edge_pair = array(
        make_edge("trust", "source", "target"),
        make_edge("distrust", "target", "source"),
    )
    edges = links.select(inline(edge_pair), "weight")
    degrees = edges.groupBy("kind", "host").agg(F.sum("weight").alias("degree"))
    share = (col("weight") / col("degree")).alias("share")
    return join_lookup(edges, degrees, ["kind", "host"]).select(
        "kind", "host", "to", share
    )


def _compute_seed_scores(
    rule_matches: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def verdict_fraction(verdict: str) -> Column:
        return avg(col("verdict").eqNullSafe(verdict).cast("double"))

    words = lit(list(blocked_words)).cast("array<string>")
    blocked_word_score = arrays_overlap(split("host", "[^a-z]+"), words).cast("double")
    pages_by_host = rule_matches.filter(col("host") != "").groupBy("host")
    distrust = greatest(verdict_fraction(BLOCK), blocked_word_score)
    return pages_by_host.agg(
        verdict_fraction(ALLOW).alias("trust"), distrust.alias("distrust")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        match = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), match)

    no_match = lit(None).cast("struct<rule:string,verdict:string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
