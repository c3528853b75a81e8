"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from playerworth.llm import joins, queries
from playerworth.llm.url_filters import apply_url_rules
from tests.llm.corpora import create_df, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://example.net",
    "HTTP://WWW.Example.NET/en/a?b=/c#d",
    "http://example.net/EN/",
    "http://example.net?/en/",
    "http://badexample.net/en/",
    "http://example.net:8080/",
    "http://net/",
    "http://.net/\nline",
    "http://É.example.com/de/ü",
    "x?to=http://example.com/de/://y",
    "http://" + "a." * 5_000 + "example.com/de/" + "b/" * 5_000,
]


def reference_verdict(url: str | None, rules) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "page_id long, url string"))


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.net/"),
        (None, "http://a.org/fr/"),
        (10, EDGE_CASE_URLS[10]),
    ]
    rules = create_df(
        spark,
        [*queries.URL_RULES, *queries.URL_RULES, (None, "/", "block")],
        RULE_SCHEMA,
    )
    actual = apply_url_rules(create_pages_df(spark, pages), rules).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*page, *reference_verdict(page[1], queries.URL_RULES)) for page in pages
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_verdicts_match_reference_with_prefix_collisions_and_ties(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [
        (page_id, "https://" + "".join(generate_host_and_path()))
        for page_id in range(500)
    ]
    actual = apply_url_rules(
        create_pages_df(spark, pages),
        create_df(spark, rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    assert sorted(actual.collect()) == [
        (*page, *reference_verdict(page[1], rules)) for page in pages
    ]


def test_handles_empty_tables_and_missing_paths_and_rejects_invalid_verdicts(spark):
    pages = create_pages_df(spark, [(1, "http://a.net")])
    assert (
        apply_url_rules(pages, create_df(spark, [], RULE_SCHEMA), default="block")
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(pages, create_df(spark, [("NET", None, "block")], RULE_SCHEMA))
        .first()
        .rule
        == "net"
    )
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_df(spark, queries.URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, create_df(spark, [("net", "/", None)], RULE_SCHEMA))


def test_query_matches_reference_for_every_page(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    expected = sorted(
        (page.page_id, *reference_verdict(page.url, queries.URL_RULES))
        for page in pages
    )
    assert sorted(queries.url_verdicts(spark, data_dir).collect()) == expected
