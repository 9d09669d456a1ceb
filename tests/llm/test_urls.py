"""Tests that URL rules are applied exactly and the tree model generalises to unseen URLs."""

import random

import pytest
from pyspark.sql import functions as F

from remitlake.llm import queries, queries_sql
from remitlake.llm.urls import classify_urls, label_by_host_words, train_url_model
from tests.llm.corpus import assert_equals_sql, generate_words, table

LABELLED_URLS_SCHEMA = "page_id long, url string, blocked boolean"


def generate_urls(seed: int, count: int) -> list[tuple]:
    """Generate labelled article URLs and three kinds of blocked URL: random hosts, crawler traps and a bad TLD."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        domain, *path_segments = generate_words(rng.randrange(10**9), rng.randint(2, 4))
        tld = rng.choice(("example", "test"))
        query = rng.choice(("", "?page=2"))
        category = rng.randrange(6)
        if category == 0:
            domain = rng.randbytes(rng.randint(5, 9)).hex()
        elif category == 1:
            query = "?" + "&".join(
                f"f{i}={rng.randrange(99)}" for i in range(rng.randint(4, 9))
            )
        elif category == 2:
            tld = "invalid"
        rows.append(
            (
                page_id,
                f"https://{domain}.{tld}/{'/'.join(path_segments)}{query}",
                category < 3,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_urls(0, 1500), (0, None, True), (0, "https://a.test/", None)]
    return train_url_model(table(spark, rows, LABELLED_URLS_SCHEMA), max_examples=1000)


def test_classifies_held_out_urls_accurately(spark, model):
    rows = generate_urls(1, 500)
    verdicts = dict(
        classify_urls(table(spark, rows, LABELLED_URLS_SCHEMA), model)
        .select("page_id", "verdict")
        .collect()
    )
    assert sum(
        (verdicts[page_id] == "block") == blocked for page_id, _, blocked in rows
    ) >= 0.98 * len(rows)


def test_parses_edge_case_urls_and_applies_rules(spark, model):
    cases = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "http://A.Example.ORG/es/x?u=http://b.com/de/": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/"),
        "x://com/de/" + "a/" * 50_000: ("com", "/de/" + "a/" * 50_000, "com/de/"),
    }
    rows = [(None, url, None) for url in cases] * 2
    pages_df = table(spark, rows, LABELLED_URLS_SCHEMA).withColumns(
        dict.fromkeys(("host", "score", "features"), F.lit(1))
    )
    classified_rows = classify_urls(pages_df, model, queries.URL_RULES).collect()
    assert sorted(
        (row.host, row.path, row.rule or "") for row in classified_rows
    ) == sorted((host, path, rule or "") for host, path, rule in [*cases.values()] * 2)
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.score >= 0.5 else "allow")
        for row in classified_rows
    )


def test_query_applies_rules_and_learns_blocked_hosts(spark, extracts_folder):
    classified_df = queries.url_verdicts(spark, extracts_folder)
    rule_verdicts_df = classified_df.drop("score").withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_equals_sql(
        rule_verdicts_df, queries_sql.RULED_URLS, extracts_folder, "pages"
    )
    blocked_count = (
        label_by_host_words(queries.corpus_table(spark, extracts_folder, "pages"))
        .filter("blocked")
        .count()
    )
    assert classified_df.filter("score >= 0.5").count() == blocked_count > 0


def test_empty_training_set_allows_all_urls(spark):
    empty_df = table(spark, [], LABELLED_URLS_SCHEMA)
    untrained_model = train_url_model(empty_df)
    assert classify_urls(empty_df, untrained_model).collect() == []
    classified_df = classify_urls(
        table(spark, generate_urls(2, 20), LABELLED_URLS_SCHEMA), untrained_model
    )
    assert {row.verdict for row in classified_df.collect()} == {"allow"}
