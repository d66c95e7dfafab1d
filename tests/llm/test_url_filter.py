"""Test URL rules on handwritten cases and the model on held-out URLs. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import avg, col

from barloom.llm import queries
from barloom.llm.starter_urls import starter_urls
from barloom.llm.url_filter import classify_urls, train_url_model

EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://NET/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.planet/": ("a.planet", "/", None, "allow"),
    "ftp://WWW.Éxample.net/en/A?b/c#d": ("www.Éxample.net", "/en/A", "net/", "block"),
    "http://casino.example.net/en/#x": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "://example.com/de/\n://org/": (
        "example.com",
        "/de/\n://org/",
        "example.com/de/",
        "block",
    ),
    "http://example.org?/fr/": ("example.org", "", None, "allow"),
    "http://luckypoker7.example/": ("luckypoker7.example", "/", None, "block"),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(starter_urls(spark))


def test_uses_longest_matching_rule_with_model_fallback(spark, model):
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in EXPECTED_BY_URL] * 2, ["url", "host", "rule"]
    )
    classified_df = classify_urls(pages_df, model, queries.URL_RULES)
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(EXPECTED_BY_URL)
    assert {row.url: row[1:] for row in rows} == EXPECTED_BY_URL


def test_held_out_accuracy(spark, model):
    held_out_df = starter_urls(spark, 900, seed=7).join(
        starter_urls(spark), "url", "left_anti"
    )
    is_correct = (col("verdict") == "block") == col("blocked")
    assert (
        classify_urls(held_out_df, model).agg(avg(is_correct.cast("int"))).first()[0]
        >= 0.97
    )


def test_handles_very_long_url_and_empty_input(spark, model):
    pages_df = spark.createDataFrame(
        [(f"http://a.example/{'-' * 2_000_000}casino-jackpot",)], ["url"]
    )
    assert classify_urls(pages_df, model).first().verdict == "block"
    assert classify_urls(pages_df.limit(0), model).count() == 0


def test_allows_all_urls_without_valid_training_examples(spark):
    labelled_df = spark.createDataFrame(
        [(None, 1), ("http://a.test", None)], ["url", "blocked"]
    )
    classified_df = classify_urls(labelled_df, train_url_model(labelled_df))
    assert set(classified_df.select("block_score", "verdict").collect()) == {
        (0.5, "allow")
    }


def test_url_verdicts_query_blocks_exactly_the_spam_hosts(spark, supplied):
    unmatched_pdf = (
        queries.url_verdicts(spark, str(supplied / "sf0.1"))
        .where("rule IS NULL")
        .toPandas()
    )
    # In the supplied dataset, only spam hostnames contain a hyphen.
    assert list(unmatched_pdf["verdict"] == "block") == list(
        unmatched_pdf["host"].str.contains("-")
    )
