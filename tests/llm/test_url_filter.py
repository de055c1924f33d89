"""Tests for URL block and allow rules. All hosts and rules are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from rootzone.llm import url_filter
from rootzone.llm.queries import URL_RULES
from rootzone.llm.url_filter import classify_urls, create_rule_table
from rootzone.workspace import literal_table, materialize
from tests.llm import made_up
from tests.llm.brute_force import collect_multiset

CASES = [
    (
        "https://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://É.org/fr/http://x.net/", "É.org", "/fr/http://x.net/", "org/fr/", "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("://net/\n", "net", "/\n", "net/", "block"),
    (
        "x://" + "a." * 9999 + "net" + "/" * 9999,
        "a." * 9999 + "net",
        "/" * 9999,
        "net/",
        "block",
    ),
    ("file:///net/", "", "/net/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_example_urls(spark, table):
    pages = made_up.with_clashing_columns(
        table("url string", *(case[:1] for case in CASES))
    )
    classified_df = classify_urls(pages, create_rule_table(spark, URL_RULES))
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)
    made_up.assert_conflicting_columns_preserved(classified_df)


def test_large_rule_set_matches_brute_force_with_prefix_collisions(
    either_session, monkeypatch
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(0)

    def make_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randrange(7)]

    rules = [(rng.choice(url_filter.VERDICTS), *make_url_parts()) for _ in range(300)]
    url_parts = [make_url_parts() for _ in range(1000)]

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (host, path, *max(matching_rules, default=(0, 0, "block", None))[2:])

    pages = literal_table(
        either_session, [(f"x://{h}{p}",) for h, p in url_parts], "url string"
    )
    classified_df = classify_urls(
        pages, create_rule_table(either_session, rules), default="block"
    )
    assert collect_multiset(
        classified_df, "host", "path", "verdict", "rule"
    ) == Counter(build_expected_row(*parts) for parts in url_parts)


@pytest.mark.parametrize(
    "flood", [CASES[-1], CASES[7]], ids=["no address", "blocked address"]
)
def test_skewed_url_is_distributed_across_partitions(strained, flood):
    base_df = literal_table(strained, [case[:1] for case in CASES], "url string")
    hot_key_df = strained.range(0, 3000, 1, 30).select(lit(flood[0]).cast("string"))
    conflicting_columns = {"lane": lit(7), "crowded": create_map(lit("a"), lit(1))}
    classified_df = classify_urls(
        base_df.union(hot_key_df).withColumns(conflicting_columns),
        create_rule_table(strained, URL_RULES),
    )
    rows = classified_df.withColumn("task", spark_partition_id()).collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    )
    assert actual == Counter([*CASES, *[flood] * 3000])
    assert all((row.lane, row.crowded) == (7, {"a": 1}) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1800


def test_unused_columns_are_pruned(spark, table):
    pages = materialize(
        table("url string, html string", ("x://net/", "<p>made up</p>"))
    )
    verdicts = classify_urls(pages, create_rule_table(spark, URL_RULES)).select(
        "verdict"
    )
    assert "ReadSchema: struct<url:string>" in verdicts._jdf.queryExecution().toString()


def test_empty_tables(spark, table):
    assert classify_urls(
        table("url string"), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    unmatched_df = classify_urls(
        table("url string", ("x://net/",)), create_rule_table(spark, [])
    )
    assert list(collect_multiset(unmatched_df, "rule", "verdict")) == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_invalid_rule_raises_value_error(spark, table, rule):
    with pytest.raises(ValueError, match="Not a usable rule"):
        classify_urls(table("url string"), create_rule_table(spark, [rule]))
