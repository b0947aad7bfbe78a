"""Test sweep-based URL matching against a brute-force check of every rule on every URL. All hosts are fake."""

import random
import re

import pytest

from tagcue.llm import jobs, jobs_sql
from tagcue.llm.url_rules import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.support import ascii_lower, table, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
)

PAGE_SCHEMA = "page_id bigint, url string"


def brute_force(pages, rules, default=ALLOW):
    for page_id, url in pages:
        parts = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, default))[
            2:
        ]


def test_url_verdicts_match_sql(spark, large_tables):
    verdicts_df = jobs.filter_urls(spark, large_tables)
    assert assert_matches_sql(verdicts_df, jobs_sql.URL_VERDICTS, large_tables) > 0
    assert not re.search("Python|NestedLoop|Cartesian", get_physical_plan(verdicts_df))


def test_deeply_nested_rules_and_skewed_urls(cramped_spark):
    def generate_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(
            rng.choices(["x", "/", "\U0010ffff", "x" * 30], k=rng.randrange(6))
        )

    rng = random.Random(2)
    rules = [
        (generate_host(), generate_path(), rng.choice([ALLOW, BLOCK]))
        for _ in range(400)
    ]
    rules += [
        ("a", "/" + "x" * depth, rng.choice([ALLOW, BLOCK])) for depth in range(140)
    ]
    pages = list(
        enumerate(
            [f"http://{generate_host()}{generate_path()}" for _ in range(2000)]
            + ["https://b.a/xx?x"] * 1000
        )
    )
    verdicts_df = apply_url_rules(
        table(cramped_spark, pages, PAGE_SCHEMA),
        table(cramped_spark, rules, RULE_SCHEMA),
        BLOCK,
    )
    assert_same_rows(rows_of(verdicts_df), brute_force(pages, rules, BLOCK))


def test_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "a://NET",
        "a://NET/",
        "a://x.net?/",
        "a://internet/",
        "a://É.Net/#",
    ]
    urls += [
        "a://example.net/EN/",
        "a://a.net:80/",
        "a://b/?c://d.net/",
        "a://org/fr/\n" + "x" * 100_000,
        "a://x.io",
    ]
    pages = [*enumerate(urls), (1, urls[5]), (1, urls[5]), (None, urls[5])]
    edge_case_rules = [
        (None, "/", BLOCK),
        ("", "", BLOCK),
        ("net", "/", None),
        ("NET", "/", ALLOW),
        ("io", None, BLOCK),
    ]
    rules_df = create_rule_table(spark, [*jobs.DEFAULT_URL_RULES, *edge_case_rules])
    verdicts_df = apply_url_rules(
        with_clashing_columns(table(spark, pages, PAGE_SCHEMA)), rules_df
    )
    assert_same_rows(
        rows_of(verdicts_df),
        brute_force(pages, [*jobs.DEFAULT_URL_RULES, ("io", "", BLOCK)]),
    )


@pytest.mark.parametrize(
    ("pages", "rules"), [([], jobs.DEFAULT_URL_RULES), ([(1, "http://a.net/")], [])]
)
def test_empty_inputs(spark, pages, rules):
    assert rows_of(
        apply_url_rules(
            table(spark, pages, PAGE_SCHEMA), create_rule_table(spark, rules)
        )
    ) == list(brute_force(pages, rules))
