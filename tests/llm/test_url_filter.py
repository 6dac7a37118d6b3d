"""Tests for URL filtering against hand-written cases, brute-force rule matching and SQL."""

import random

import pytest

from tests.llm.support import assert_matches_definition, with_clashing_columns
from tests.support import LARGE_DATA_CONF, get_physical_plan, settings, values
from tillweek.llm.queries import URL_RULES, url_verdicts
from tillweek.llm.url_filter import RULE_SCHEMA, classify_urls


def run_url_filter(spark, urls, rules=URL_RULES, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return classify_urls(pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "ftp://\u00c9.net/fr/a://b\nc": (
            "\u00c9.net",
            "/fr/a://b\nc",
            "net/fr/",
            "block",
        ),
        "://net/es/": ("net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, cases)
    assert {
        url: tuple(rest) for url, *rest in values(result_df.drop("page_id"))
    } == cases


@pytest.mark.parametrize("prefix_bytes", [1, 4])
@pytest.mark.parametrize("joins_in_place", [0, 24])
def test_hash_prefix_collisions_do_not_affect_results(
    spark, monkeypatch, prefix_bytes, joins_in_place
):
    monkeypatch.setattr("tillweek.llm.url_filter.MOST_JOINS_IN_PLACE", joins_in_place)
    rng = random.Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(150)
    ]
    host_paths = [generate_host_path() for _ in range(400)]

    def brute_force_classify(host, path):
        matches = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        return rule, verdict

    urls = [f"http://{host}{path}" for host, path in host_paths]
    result_df = run_url_filter(
        spark, urls, rules, default="block", prefix_bytes=prefix_bytes
    )
    expected = [
        (page_id, *brute_force_classify(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]
    assert values(result_df, "page_id", "rule", "verdict") == expected


def test_small_rule_table_avoids_page_shuffle_and_large_table_is_not_broadcast(spark):
    urls = ["http://a.net/es/", "http://a.org"]
    broadcast_df = run_url_filter(spark, urls)
    assert "hashpartitioning(host" not in get_physical_plan(broadcast_df)
    with settings(spark, LARGE_DATA_CONF):
        shuffled_df = run_url_filter(spark, urls)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        assert values(shuffled_df) == values(broadcast_df)


def test_handles_incomplete_rules(spark):
    rules = [
        ("block", "A.org", None),
        (None, "org", "/"),
        ("block", None, "/"),
        ("?", "org", "/"),
    ]
    result_df = run_url_filter(spark, ["http://a.org", "http://b.org/"], rules)
    assert values(result_df, "page_id", "rule") == [(0, "a.org"), (1, None)]


def test_handles_duplicate_rows_long_urls_and_clashing_columns(spark):
    url = "http://" + "a." * 20_000 + "net/es/" + "b/" * 50_000
    pages_df = spark.createDataFrame([(None, url)] * 2, "page_id long, url string")
    pages_df = with_clashing_columns(pages_df, "verdict", "row", "a.b")
    result_df = classify_urls(pages_df, spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    assert (
        values(result_df, "page_id", "verdict", "row")
        == [(None, "block", "own row")] * 2
    )


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert values(run_url_filter(spark, ["http://a.com/"], []), "rule", "verdict") == [
        (None, "allow")
    ]


def test_sample_pages_match_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, url_verdicts, sample_dir)
