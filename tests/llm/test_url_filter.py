"""Tests for the URL-to-rule range join, checked by matching every rule against every URL. All URLs are synthetic."""

import random
import re

import pytest

from lapframe.llm.url_filter import classify_urls
from lapframe.session import ROWS_PER_TASK_CONF
from tests.llm.support import make_df_with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
HOSTS = (
    "org",
    "a.org",
    "b.a.org",
    "c.b.a.org",
    "a-b.org",
    "aa.org",
    "a.org.",
    "a.org:80",
    "É.org",
    "com",
    "a.com",
)
PATHS = ("", "/", "/x", "/x/", "/x/y", "/xy", "/X/")
EDGE_CASE_URLS = (
    None,
    "",
    "a.org/x/",
    "://",
    "HTTP://B.A.ORG/x/y?q=/z#f",
    "http://a.org?/x/",
    "x://a.org/x/\n://com/",
)


def brute_force_url_filter(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        *(
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        ),
        url,
    )


@pytest.mark.parametrize("task_rows", [10, 250_000])
def test_verdicts_match_brute_force_regardless_of_partitioning(
    spark, configure, task_rows
):
    configure({ROWS_PER_TASK_CONF: task_rows})
    rng = random.Random(0)
    rules = [
        (rng.choice(HOSTS), rng.choice(PATHS), rng.choice(["allow", "block"]))
        for _ in range(25)
    ]
    rules += [
        ("a.org", "/x/", "allow"),
        ("a.org", "/x/", "block"),
        ("b.a.org", "/", "allow"),
    ]
    urls = [
        f"https://{prefix}{host}{path}"
        for host in HOSTS
        for path in PATHS
        for prefix in ("", "www.")
    ]
    pages = [
        *enumerate([*urls, *EDGE_CASE_URLS, "http://a.org/" + "x" * 100_000]),
        *[(None, "http://b.a.org/x/y")] * 80,
    ]

    classified_df = classify_urls(
        make_df_with_conflicting_columns(spark, PAGES, pages),
        make_df(spark, RULES, rules),
    )
    assert_same_rows(
        classified_df,
        [(page_id, *brute_force_url_filter(url, rules)) for page_id, url in pages],
    )
    assert not re.search("Broadcast|Cartesian", get_physical_plan(classified_df))


def test_handles_incomplete_rules_and_empty_inputs(spark):
    pages_df = make_df(spark, PAGES, [(1, "http://a.org/x"), (2, None)])
    rules_df = make_df(
        spark, RULES, [(None, "/", "allow"), ("", "", "allow"), ("A.org", None, None)]
    )
    assert_same_rows(
        classify_urls(pages_df, rules_df).select("rule", "verdict"),
        [("a.org", "block"), (None, "allow")],
    )
    assert_same_rows(
        classify_urls(pages_df, rules_df.limit(0), "block").select("rule", "verdict"),
        [(None, "block")] * 2,
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
