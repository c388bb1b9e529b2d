"""Rule-based URL filtering, extended to all hosts by propagating trust and distrust over the link graph.

Trust propagates along links from trusted hosts, as personalised PageRank (Gyöngyi et al., "Combating Web
Spam with TrustRank", VLDB 2004). Distrust propagates backwards from blocked hosts to the hosts that link
to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", AIRWeb 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from formulary.llm.columns import ascii_lower, url_host, url_path
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage, stage_with_metrics, staged_result

ALLOW, BLOCK = "allow", "block"
EDGES_PER_LANE = 50_000
# Words that mark a host name as adult content, gambling, advertising or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Captures the host of an absolute link. Comments and scripts match without a host, so links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed starts at 1, so scores are comparable across graph sizes."""

    damping: float = 0.85
    """Fraction of a host's score that is propagated, split evenly among its neighbours."""
    tolerance: float = 1e-3
    """Convergence threshold: stop once further iterations can add at most this much to the total score."""
    min_distrust: float = 0.1
    """A host is blocked if its distrust is at least this and exceeds its trust."""

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be at least 0 and below 1, and tolerance above 0"
            )


@staged_result
def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page ``(page_id, url, html)`` as allowed or blocked.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's
    ``trust`` and ``distrust``. The longest matching rule applies, with block rules winning ties.
    If no rule matches, ``rule`` is null and the host's scores determine the verdict.

    A host is a blocked seed if its name contains one of the ``blocked_words`` or the rules block most of its
    pages. Otherwise it is a trusted seed if the rules allow more of its pages than they block. A host
    that appears only as a link target is evaluated on its root path.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph, and is allowed.
    Null HTML yields no links. Ids may be null or duplicated, and duplicate rows are counted separately.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    parsed_urls = stage(parsed_urls.withColumn("rule", _longest_matching_rule(rules)))
    links = stage(extract_host_links(pages))

    root_pages = links.select(
        col("target").alias("host"), lit("/").alias("path")
    ).distinct()
    uncrawled = root_pages.join(
        parsed_urls.select("host").distinct(), "host", "left_anti"
    )
    rule_matches = parsed_urls.select("host", "rule").union(
        uncrawled.select("host", _longest_matching_rule(rules))
    )
    n_allowed, n_blocked = (
        count_if(col("rule.verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    seed_verdict = when(has_blocked_word | (2 * n_blocked > count("*")), BLOCK).when(
        n_allowed > n_blocked, ALLOW
    )
    hosts = stage(
        rule_matches.groupBy("host").agg(
            seed_verdict.alias("verdict"), count("*").alias("n_pages")
        )
    )

    scores = propagate(links, hosts.filter(isnotnull("verdict")), propagation)
    hosts = (
        hosts.drop("verdict")
        .join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    is_distrusted = (col("distrust") >= propagation.min_distrust) & (
        col("distrust") > col("trust")
    )
    return lookup_join(
        parsed_urls, hosts, "host", "n_pages", spread_by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-level links ``(source, target)`` in the pages, excluding self-links."""
    targets = explode(array_distinct(regexp_extract_all("html", lit(_LINKED_HOST))))
    links = pages.select(url_host("url").alias("source"), targets.alias("target"))
    links = links.withColumn("target", ascii_lower("target"))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


@staged_result
def propagate(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Propagate scores from seeds ``(host, verdict)`` over links, returning ``(host, trust, distrust)``.

    ``links`` comes from `extract_host_links`. Each score is a sum over all walks from the seeds, which
    equals personalised PageRank up to a constant factor. Unreachable hosts are omitted. Trust and
    distrust share the same joins, and the edges of high-degree nodes are salted (``lane``) to limit skew.
    """

    def node(host_col: str, verdict: Column) -> Column:
        return struct(col(host_col).alias("host"), verdict.alias("verdict"))

    forward = links.select(
        node("source", lit(ALLOW)).alias("node"),
        node("target", lit(ALLOW)).alias("next"),
    )
    edges = forward.union(
        links.select(node("target", lit(BLOCK)), node("source", lit(BLOCK)))
    )
    n_salts = ceil(col("degree") / EDGES_PER_LANE)
    degrees = stage(edges.groupBy("node").agg(count("*").alias("degree")))
    edges = lookup_join(edges, degrees, "node", "degree", spread_by="next")
    edges = stage(
        edges.select("node", "next", pmod(xxhash64("next"), n_salts).alias("lane"))
    )

    next_frontier = seeds.select(
        node("host", col("verdict")).alias("node"), lit(1.0).alias("score")
    ).distinct()
    score_deltas = []
    while True:
        frontier, metrics = stage_with_metrics(
            next_frontier, moving=coalesce(F.sum("score"), lit(0.0))
        )
        score_deltas.append(frontier)
        # Test the sum, as small scores can accumulate on one host. Each iteration propagates at most ``damping`` of it.
        if (
            metrics["moving"] * propagation.damping / (1 - propagation.damping)
            <= propagation.tolerance
        ):
            break
        replicated = frontier.join(degrees, "node").withColumn(
            "lane", explode(sequence(lit(0), n_salts - 1))
        )
        incoming_score = F.sum(propagation.damping * col("score") / col("degree"))
        next_frontier = (
            replicated.join(edges, ["node", "lane"])
            .groupBy("next")
            .agg(incoming_score)
            .toDF("node", "score")
        )

    trust, distrust = (
        F.sum(when(col("node.verdict") == verdict, col("score")).otherwise(0.0))
        for verdict in (ALLOW, BLOCK)
    )
    # Round off floating-point differences caused by summation order, so that equal scores compare as equal.
    rounded = F.round(trust, 9).alias("trust"), F.round(distrust, 9).alias("distrust")
    return (
        reduce(DataFrame.union, score_deltas)
        .groupBy(col("node.host").alias("host"))
        .agg(*rounded)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching the ``host`` and ``path`` columns, or null."""
    dotted_host = concat(lit("."), "host")
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    ):
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
