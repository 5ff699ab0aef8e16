import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from tempolake.llm import queries, sql
from tempolake.llm.bloom_cascade import build_cascade
from tempolake.llm.url_filter import find_abusive_domains, apply_url_rules, url_rules
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of
from tests.llm.corpus import assert_clashing_columns_kept, records, table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_bloom_cascade_is_compact_and_exact_over_known_keys(spark):
    keys_df = spark.range(150_000).toDF("key")
    cascade = build_cascade(keys_df.filter("key % 20 = 3"), keys_df)
    assert (
        len(cascade.levels) > 2
        and sum(len(level.bits) for level in cascade.levels) < 2 * 7500
    )
    assert (
        keys_df.filter(cascade.contains(col("key")) != expr("key % 20 = 3")).count()
        == 0
    )


def test_edge_case_urls(spark):
    # All URLs are synthetic.
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://M.Example.ORG/es/1?x=/en/#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "http://m.best-casino.example.net/",
            "m.best-casino.example.net",
            "/",
            None,
            "block",
        ),
        (
            "http://casino.example.com/fr/",
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            f"x://{'a.' * 20_000}com/de/\n",
            "a." * 20_000 + "com",
            "/de/\n",
            "com/de/",
            "block",
        ),
    ] * 2
    pages_df = table(
        spark, [(None, url, 7) for url, *_ in expected], f"{PAGES}, host int"
    )
    verdicts_df = apply_url_rules(
        pages_df, url_rules(spark, queries.URL_RULES), find_abusive_domains(pages_df)
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_clashing_columns_kept(verdicts_df)


@pytest.mark.parametrize("keys_per_cascade", [70, 1000])
def test_many_overlapping_rules_match_brute_force(spark, keys_per_cascade):
    rng = random.Random(4)

    def generate_host_and_path(n_labels):
        return ".".join(rng.choices("abcd", k=n_labels)), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(rng.randint(2, 3)), rng.choice(["allow", "block"]))
        for _ in range(100)
    ]
    rules += [("a", "/x", "allow"), ("a", "/x", "block")]
    urls = [generate_host_and_path(rng.randint(1, 4)) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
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
        expected.append(
            (page_id, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (page_id, None, "allow")
        )

    pages_df = table(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    invalid_rules = [(None, "/", "block"), ("b", "/", None), ("b", "/", "maybe")]
    verdicts_df = apply_url_rules(
        pages_df,
        table(spark, rules + invalid_rules, RULES),
        keys_per_cascade=keys_per_cascade,
    )
    assert_same_rows(verdicts_df.select("page_id", "rule", "verdict"), expected)


def test_empty_tables(spark):
    assert (
        records(
            apply_url_rules(
                table(spark, [], PAGES), url_rules(spark, queries.URL_RULES)
            )
        )
        == []
    )
    verdicts_df = apply_url_rules(
        table(spark, [(1, "http://a/")], PAGES), url_rules(spark, [])
    )
    assert_same_rows(verdicts_df.select("rule", "verdict"), [(None, "allow")])


def test_query_matches_sql_without_joins_or_python_udfs(spark, samples):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{samples}/sf0.1/pages.parquet'")
    verdicts_df = queries.url_verdicts(spark, str(samples / "sf0.1"))
    assert not re.search("Join|Exchange|Python|Arrow", plan_of(verdicts_df))
    assert_matches_sql(verdicts_df, connection, sql.URL_VERDICTS)
