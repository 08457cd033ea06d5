"""Tests for URL filtering. All URLs are fictitious."""

import random

import pytest

from starmart.llm import jobs
from starmart.llm.url_filter import RuleIndex, apply_url_rules
from starmart.plain_sql import load_sql
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, get_final_plan, collect_sorted_rows

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


def test_verdicts_for_edge_case_urls_and_rules(frame):
    rules_df = frame(
        RULES,
        ("Example.TEST", "/a", "block"),
        ("example.test", "a/b", "allow"),
        ("both.test", None, "allow"),
        ("both.test", "", "block"),
        *[
            (None, "/", "block"),
            ("", "", "block"),
            ("test", "/", None),
            ("test/", "", "block"),
        ],
    )
    long_host = "a." * 50_000 + "both.test"
    cases = [
        (None, "", "", None, "allow"),
        ("example.test/a", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.test/ab?q#f",
            "www.example.test",
            "/ab",
            "example.test/a",
            "block",
        ),
        (
            "x://example.test/a/b/://c",
            "example.test",
            "/a/b/://c",
            "example.test/a/b",
            "allow",
        ),
        ("x://example.test/A", "example.test", "/A", None, "allow"),
        ("x://notexample.test/a", "notexample.test", "/a", None, "allow"),
        ("x://É.both.test?/a", "É.both.test", "", "both.test", "block"),
        (f"x://{long_host}", long_host, "", "both.test", "block"),
    ]
    pages_df = frame(PAGES, *[(None, url) for url, *_ in cases * 2])
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df), RuleIndex.build(rules_df)
    )
    assert verdicts_df.collect() == [(None, *expected) for _, *expected in cases * 2]
    assert "Exchange" not in get_final_plan(verdicts_df)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_selects_longest_match_across_shards_and_hash_collisions(frame, digest_bits):
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 3)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)
    }
    urls = [generate_host_and_path() for _ in range(400)]
    expected = []
    for host, path in urls:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                len(expected),
                best_match and "".join(best_match),
                rules.get(best_match, "block"),
            )
        )
    index = RuleIndex.build(
        frame(RULES, *[(*r, rules[r]) for r in rules]), digest_bits, 7
    )
    pages_df = frame(PAGES, *enumerate(f"http://{host}{path}" for host, path in urls))
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, index, "block"), "page_id", "rule", "verdict"
        )
        == expected
    )


def test_empty_rules_allow_all_and_empty_pages_return_no_rows(frame):
    index = RuleIndex.build(frame(RULES))
    pages_df = frame(PAGES, (1, "x://a/"))
    assert apply_url_rules(pages_df, index).collect() == [(1, "a", "/", None, "allow")]
    assert apply_url_rules(frame(PAGES), index).collect() == []


def test_matches_reference_sql_on_sample_data(spark, larger_archive):
    statement = load_sql("starmart.llm", "url_verdicts")
    assert_matches_sql(spark, jobs.url_verdicts, statement, [larger_archive])
