"""Test URL filter rules and alias propagation on synthetic sites."""

from random import Random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from rarefold.llm.queries import url_verdicts
from rarefold.llm.tables import SCHEMAS
from rarefold.llm.url_filters import apply_url_rules, create_rule_table
from rarefold.llm.urls import resolve_url
from tests.llm.support import assert_matches_sql_file, with_conflicting_columns
from tests.support import make_df, collect_sorted

RULES = [
    *(("block", "bad.test/"), ("allow", "bad.test/ok"), ("allow", "good.test/")),
    *(
        ("block", "tie.test/"),
        ("allow", "tie.test/"),
        (None, "x.test/"),
        ("block", None),
    ),
]


def make_pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows_with_ids))


def make_canonical_link(target):
    return f"<LINK href='{target}' rel=canonical>"


def test_rules_take_precedence_and_aliases_inherit_verdicts(spark):
    meta_refresh = '<meta content="0; URL=//a.test/" http-equiv="Refresh">'
    ignored_links = "<!-- {0} --><script>{0}</script>".format(
        make_canonical_link("http://bad.test/")
    )
    cases = [
        ("http://Sub.BAD.test/x?q#f", None, "bad.test/", "block", "rule"),
        (
            "http://bad.test/okay",
            make_canonical_link("/2"),
            "bad.test/ok",
            "allow",
            "rule",
        ),
        ("http://bad.test/2", "", "bad.test/", "block", "rule"),
        (
            "http://c.test/",
            make_canonical_link("http://bad.test/2"),
            None,
            "allow",
            "alias",
        ),
        (
            "http://a.test/",
            "x" * 100_000 + make_canonical_link("http://bad.test/1"),
            None,
            "block",
            "alias",
        ),
        ("https://www.a.test?utm_source=x#top", None, None, "block", "alias"),
        ("http://a.test/?page=2", None, None, "allow", "default"),
        ("http://b.test/", meta_refresh, None, "block", "alias"),
        ("http://b.test/", meta_refresh, None, "block", "alias"),
        ("http://notbad.test/", ignored_links, None, "allow", "default"),
        ("http://tie.test/", None, "tie.test/", "allow", "rule"),
        ("http://x.test/", None, None, "allow", "default"),
        (
            "bad.test/",
            make_canonical_link("http://bad.test/"),
            None,
            "allow",
            "default",
        ),
        (None, None, None, "allow", "default"),
    ]
    pages = make_pages(spark, [case[:2] for case in cases])
    results = collect_sorted(apply_url_rules(pages, create_rule_table(spark, RULES)))
    assert [row[3:] for row in results] == [case[2:] for case in cases]
    assert [results[n][1:3] for n in (0, -2, -1)] == [
        ("sub.bad.test", "/x"),
        ("", ""),
        ("", ""),
    ]


def test_verdicts_propagate_within_connected_components(spark):
    rng = Random(0)
    hosts = rng.choices(["bad", "good", "other"], [6, 1, 60], k=200)
    urls = [f"http://{host}.test/{page_id}" for page_id, host in enumerate(hosts)]
    edges = [(n, n - n % 10 + rng.randrange(10)) for n in range(200)]
    components = [{page_id} for page_id in range(200)]
    for src, dst in edges:
        for member in (merged := components[src] | components[dst]):
            components[member] = merged
    reachable_hosts = [
        {hosts[member] for member in component} - {"other"} for component in components
    ]
    blocked = [
        host == "bad" or reachable == {"bad"}
        for host, reachable in zip(hosts, reachable_hosts)
    ]

    redirects = make_df(
        spark, "url STRING, target STRING", [(urls[a], urls[b]) for a, b in edges]
    )
    pages = make_pages(spark, [(url, None) for url in urls])
    results = collect_sorted(
        apply_url_rules(pages, create_rule_table(spark, RULES), redirects)
    )
    assert [row[4] == "block" for row in results] == blocked


@pytest.mark.usefixtures("no_broadcast")
def test_selects_longest_prefix_match_on_host_with_many_rules(spark):
    rng = Random(1)

    def generate_host_path(length_limit):
        path = "".join(rng.choices("abcé/", k=rng.randrange(2, length_limit)))
        return f"{rng.choice(['hot.test', 'a.hot.test'])}/{path}"

    rules = [
        (rng.choice(["allow", "block"]), generate_host_path(7)) for _ in range(600)
    ]
    host_paths = [generate_host_path(9) for _ in range(3000)]

    def find_longest_match(host_path):
        matches = [
            (len(rule), verdict == "allow", rule, verdict)
            for verdict, rule in rules
            if host_path.startswith((rule, f"a.{rule}"))
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages = make_pages(
        spark, [(f"http://{host_path}", None) for host_path in host_paths]
    )
    results = apply_url_rules(
        pages, make_df(spark, "verdict STRING, rule STRING", rules)
    )
    assert [row[3:5] for row in collect_sorted(results)] == [
        find_longest_match(host_path) for host_path in host_paths
    ]


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q", "https://a.test", "http://a.test/b/"]
    references = [
        "g",
        "./g/",
        "../g?x",
        "../../../g",
        "..",
        "/g",
        "//b.test/g",
        "?y",
        "ftp://c/",
    ]
    rows = [(base, reference) for base in bases for reference in references]
    df = make_df(spark, "base STRING, reference STRING", rows)
    resolved = df.withColumn("url", resolve_url(F.col("base"), F.col("reference")))
    assert collect_sorted(resolved) == sorted((*row, urljoin(*row)) for row in rows)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(make_pages(spark, []), create_rule_table(spark, [])).collect()
        == []
    )


def test_rule_verdicts_match_sql(spark, data_dir):
    assert_matches_sql_file(
        url_verdicts(spark, data_dir).dropna(), "url_rules", data_dir
    )
