from __future__ import annotations

import random
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.llm.texts import (
    collect_row_counts,
    read_table_rows,
    with_conflicting_columns,
)
from tillwatch.llm.queries import URL_RULES, url_verdicts
from tillwatch.llm.url_filter import extract_host_links, judge_urls, propagate
from tillwatch.runtime import create_small_dataframe


def _make_pages_df(spark, rows):
    return create_small_dataframe(spark, rows, "page_id long, url string, html string")


def _make_rules_df(spark, rules=URL_RULES):
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    # Synthetic URLs.
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://blog.example.com/en/1",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/x\ny", "a.net", "/fr/x\ny", "net/fr/", "block"),
        ("http://a.net/fr", "a.net", "/fr", None, "allow"),
        ("http://b.com?u=http://c.net/es/", "b.com", "", None, "allow"),
        ("http://É.com:80/", "É.com:80", "/", None, "allow"),
        (
            "://" + "a." * 5000 + "net/es/",
            "a." * 5000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[2])]
    pages_df = with_conflicting_columns(
        _make_pages_df(
            spark, [(page_id, case[0], None) for page_id, case in cases_with_ids]
        )
    )
    verdicts_df = judge_urls(pages_df, _make_rules_df(spark, URL_RULES * 2))
    assert collect_row_counts(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((n, *case[1:]) for n, case in cases_with_ids)


def test_extracts_only_cross_host_links(spark):
    html = """<A class=x HREF='https://B.test/1'> <a href=//c.test> <a href="/d"> <a href="http://a.test/">
        <img src="http://e.test"> <a data-href="http://f.test"> <a href="http://b.test?2"> <a href="mailto:g.test">"""
    pages_df = _make_pages_df(
        spark,
        [(1, "http://a.test/", html), (2, None, html), (3, "http://h.test", None)],
    )
    assert collect_row_counts(extract_host_links(pages_df)) == Counter(
        [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_scores_solve_pagerank_equations(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(70)}
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    seeds = np.zeros((30, 2))
    seeds[[1, 2, 3], 0], seeds[[0, 4], 1] = 1, 0.5
    scores_df = propagate(
        create_small_dataframe(
            spark,
            [tuple(map(str, edge)) for edge in edges],
            "source string, target string",
        ),
        create_small_dataframe(
            spark,
            zip(map(str, range(30)), *seeds.T),
            "host string, trust double, distrust double",
        ),
        damping=0.4,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in scores_df.select("host", "trust", "distrust").collect():
        actual[int(host)] = host_scores
    for score_index, links in enumerate([adjacency, adjacency.T]):
        transition_matrix = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        assert actual[:, score_index] == pytest.approx(
            np.linalg.solve(
                np.eye(30) - 0.4 * transition_matrix.T, seeds[:, score_index]
            ),
            abs=2e-3,
        )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    links = {
        "good": ["press"],
        "press": ["bad"],
        "farm": ["worse"],
        "feeder": ["farm"],
        "bad": ["victim"],
    }
    hosts = [*links, "worse", "victim", "island"]
    html_by_host = {
        host: "".join(f'<a href="//{target}.test">' for target in targets)
        for host, targets in links.items()
    }
    rows = [(1, f"http://{host}.test/", html_by_host.get(host)) for host in hosts]
    rules = [
        ("allow", "good.test", "/"),
        ("block", "bad.test", "/"),
        ("block", "worse.test", None),
    ]
    blocked_df = judge_urls(
        _make_pages_df(spark, rows), _make_rules_df(spark, rules)
    ).filter("verdict = 'block'")
    assert {row.host for row in blocked_df.collect()} == {
        "bad.test",
        "worse.test",
        "farm.test",
        "feeder.test",
    }


def test_handles_empty_pages_or_rules(spark):
    assert judge_urls(_make_pages_df(spark, []), _make_rules_df(spark)).isEmpty()
    assert (
        judge_urls(
            _make_pages_df(spark, [(1, "http://a.net/es/", "")]),
            _make_rules_df(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_classifies_every_page(spark, small_dir):
    verdicts_by_page = {
        row.page_id: row for row in url_verdicts(spark, small_dir).collect()
    }
    for page_id, url in read_table_rows(small_dir, "pages", "page_id", "url"):
        _, host, path, *_ = urlsplit(url)
        matching_rules = {
            domain + prefix: verdict
            for verdict, domain, prefix in URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        }
        row, rule = verdicts_by_page.pop(page_id), max(
            matching_rules, key=len, default=None
        )
        link_verdict = "block" if row.distrust - row.trust > 0.5 else "allow"
        assert row[1:5] == (
            host.lower(),
            path,
            rule,
            matching_rules.get(rule, link_verdict),
        )
    assert not verdicts_by_page
