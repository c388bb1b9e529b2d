"""Test URL rules on known cases, and score propagation against a direct linear solve. All hosts are fictitious."""

import random

import numpy as np

from formulary.llm.queries import URL_RULES
from formulary.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    judge_urls,
    propagate,
)
from tests.llm.test_main_text import pages
from tests.support import assert_same_rows, records

URL_RULE_CASES = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "://net/": ("net", "/", "net/", "block"),
    "http://bare.net?x=/": ("bare.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://port.net:80/": ("port.net:80", "/", None, "allow"),
    "https://example.com/de/a://b": (
        "example.com",
        "/de/a://b",
        "example.com/de/",
        "block",
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://big-casino.org/fr/": ("big-casino.org", "/fr/", "org/fr/", "allow"),
    "http://big-casino.org/": ("big-casino.org", "/", None, "block"),
    "example.net/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    actual = judge_urls(
        pages(spark, [(None, url, None) for url in URL_RULE_CASES] * 2), URL_RULES
    )
    assert_same_rows(
        actual.select("host", "path", "rule", "verdict"), [*URL_RULE_CASES.values()] * 2
    )


def test_extracts_edges_only_from_external_anchor_links(spark):
    markup = """<A class=x HREF = 'HTTPS://One.example/a'> <a href=//two.example> <a href="http://one.example">
        <a href="/local"> <a href="http://own.example/"> <a data-href="http://no.example"> <img src="//no.example">
        <!-- <a href="//no.example"> --> <script>"<a href='//no.example'>"</script>"""
    actual = extract_host_links(
        pages(spark, [(1, "http://own.example/", markup), (2, None, markup)])
    )
    assert_same_rows(
        actual, [("own.example", "one.example"), ("own.example", "two.example")]
    )


def test_blocks_hosts_based_on_propagated_scores(spark):
    outlinks = {
        "farm.com/": ["elsewhere.net"],
        "feeder.com/": ["farm.com"],
        "library.org/fr/": ["paper.com"],
        "paper.com/": ["elsewhere.net"],
        "blocked.net/": ["victim.com"],
        "victim.com/": [],
    }
    rows = [
        (1, f"http://{url}", "".join(f'<a href="//{host}">' for host in hosts))
        for url, hosts in outlinks.items()
    ]
    blocked_df = judge_urls(pages(spark, rows), URL_RULES).filter("verdict = 'block'")
    expected = [
        ("blocked.net", 1.0),
        ("farm.com", 0.85 / 2),
        ("feeder.com", 0.85**2 / 2),
    ]
    assert_same_rows(blocked_df.select("host", "distrust"), expected)


def test_small_distrust_scores_accumulate_at_link_farm_hub(spark):
    farm_hosts = [f"farm{i}.com" for i in range(1000)]
    rows = [(1, f"http://{host}/", '<a href="//blocked.net">') for host in farm_hosts]
    rows.append(
        (2, "http://hub.com/", "".join(f'<a href="//{host}">' for host in farm_hosts))
    )
    blocked_df = judge_urls(pages(spark, rows), URL_RULES).filter("verdict = 'block'")
    assert_same_rows(blocked_df.select("host", "distrust"), [("hub.com", 0.85**2)])


def test_scores_solve_the_pagerank_equations(spark, as_if_huge):
    rng, n_hosts, damping = random.Random(0), 30, 0.3
    edges = {(0, host) for host in range(1, 20)} | {
        tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)
    }
    seeds = {0: "allow", 5: "allow", 7: "block", 29: "block"}
    links_df = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [(str(host), verdict) for host, verdict in seeds.items()],
        "host string, verdict string",
    )
    actual = {
        int(row["host"]): row
        for row in records(
            propagate(links_df, seeds_df, PropagationConfig(damping, tolerance=1e-4))
        )
    }

    adjacency = np.array(
        [[(src, dst) in edges for dst in range(n_hosts)] for src in range(n_hosts)]
    )
    for score_col, verdict, matrix in ("trust", "allow", adjacency), (
        "distrust",
        "block",
        adjacency.T,
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed_vector = [seeds.get(host) == verdict for host in range(n_hosts)]
        scores = [
            actual[host][score_col] if host in actual else 0 for host in range(n_hosts)
        ]
        np.testing.assert_allclose(
            scores,
            np.linalg.solve(np.eye(n_hosts) - damping * transition.T, seed_vector),
            atol=1e-4,
        )
