"""Test data mixing against iterative apportionment and budget redistribution."""

from collections import Counter
from fractions import Fraction
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from barloom.llm import queries
from barloom.llm.mixing import MixtureConfig, apportion, mix_documents, plan_mixture
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, prose

SMALL_SHARDS = MixtureConfig(block_words=8, shard_documents=10)


def expected_source_allocations(sizes: list[int], weights: list[float]) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            2 * size if i in capped else scale * weights[i]
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            source for source, size in enumerate(sizes) if targets[source] > 2 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


def summarize_by_source(plan_pdf: pd.DataFrame) -> pd.DataFrame:
    aggregations = {
        "size": "sum",
        "source_size": "max",
        "target": "max",
        "taken": "sum",
    }
    return plan_pdf.groupby("source", dropna=False).agg(aggregations)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot"] * 150 + ["B", "a", "", "😀", "ｚ", None] * 15
    rows = [
        (i, prose(i % 60, i), "xx", source, 0) for i, source in enumerate(sources, 1)
    ]
    edge_case_rows = [
        (None, "a\tb\x0bc\xa0d", None, "B", None),
        (900, None, "xx", "blank", 0),
        rows[5],
    ]
    return documents(
        spark, [], *rows, *edge_case_rows, (901, prose(3000, 1), "xx", "a", 0)
    )


def test_apportion_matches_sequential_sainte_lague(spark):
    rng, rows, expected = Random(1), [], {}
    for group in range(60):
        votes = [
            *(rng.choice((0, 1, 3, 9, rng.randrange(999))) for _ in range(group % 9)),
            3,
        ]
        total_seats, seats = rng.randrange(300), Counter()
        for _ in range(total_seats):
            quotients = [
                Fraction(count, 2 * seats[party] + 1)
                for party, count in enumerate(votes)
            ]
            seats[quotients.index(max(quotients))] += 1
        rows += [
            (group, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected |= {(group, party): seats[party] for party in range(len(votes))}
    votes_df = spark.createDataFrame(rows, "g int, party int, votes long, house long")
    allocations_df = apportion(votes_df, ["g"], "party", "votes", "house", "seats")
    assert {
        (row.g, row.party): row.seats for row in allocations_df.collect()
    } == expected


def test_source_allocations_approximate_redistributed_targets(corpus):
    plan_df = plan_mixture(corpus, (5, 2, 1), SMALL_SHARDS)
    plan_pdf = plan_df.toPandas()
    summary = summarize_by_source(plan_pdf)
    assert list(summary.index[:-1]) == ["", "B", "a", "blank", "hot", "ｚ", "😀"]
    assert list(summary["size"]) == list(summary["source_size"])
    expected = expected_source_allocations(
        list(summary["size"]), [5, 2, 1, 5, 2, 1, 5, 2]
    )
    assert list(summary["target"]) == pytest.approx(expected)
    assert list(summary["taken"]) == pytest.approx(expected, rel=0.005, abs=8)
    assert len(plan_pdf) == corpus.distinct().count()
    assert plan_pdf["taken"].between(0, 2 * plan_pdf["size"]).all()
    assert plan_pdf.groupby(["source", "shard"]).size().max() < 25
    assert_same_rows(
        plan_mixture(corpus.repartition(7), (5, 2, 1), SMALL_SHARDS), plan_df
    )


def test_mixture_matches_planned_word_counts_and_truncates_few_documents(spark, corpus):
    weights_df = spark.createDataFrame(
        [("hot", 1), ("a", 1), (None, 9)], "source string, weight int"
    )
    config = MixtureConfig(budget=0.9, block_words=8, shard_documents=40)
    docs_df = corpus.withColumns(
        {name: lit(name) for name in ("size", "key", "row", "copy")}
    )
    plan_pdf = plan_mixture(docs_df, weights_df, config).toPandas()
    mixed_pdf = mix_documents(docs_df, weights_df, config).toPandas()

    assert list(mixed_pdf.columns) == [*docs_df.columns, "n_words"]
    assert set(mixed_pdf["source"]) == {"hot", "a", None}
    assert list(mixed_pdf["text"].str.split().map(len)) == list(mixed_pdf["n_words"])
    planned_words = plan_pdf[plan_pdf["taken"] > 0].set_index("doc_id")["taken"]
    assert (
        mixed_pdf.groupby("doc_id")["n_words"].sum().to_dict()
        == planned_words.to_dict()
    )
    original_texts = mixed_pdf["doc_id"].map(
        dict(corpus.select("doc_id", "text").collect())
    )
    assert all(
        text in original for text, original in zip(mixed_pdf["text"], original_texts)
    )
    assert 0 < (mixed_pdf["text"] != original_texts).sum() <= 2 * 6


def test_source_mixture_query_meets_targets_without_python_udfs(
    spark, supplied, capsys
):
    plan_df = queries.source_mixture(spark, str(supplied / "sf0.001"))
    summary = summarize_by_source(plan_df.toPandas())
    assert summary["target"].sum() == pytest.approx(1.5 * summary["size"].sum())
    assert list(summary["taken"]) == pytest.approx(
        list(summary["target"]), abs=MixtureConfig.block_words
    )
    plan_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mixture(spark, texts):
    assert mix_documents(documents(spark, texts), (1,)).count() == 0


def test_skewed_source_is_spread_across_partitions_without_broadcast(
    corpus, setting, monkeypatch
):
    monkeypatch.setattr("barloom.llm.tasks.MAX_BROADCAST_ROWS", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan_df = plan_mixture(corpus, (1,), SMALL_SHARDS).withColumn(
        "task", spark_partition_id()
    )
    assert (
        plan_df.toPandas()
        .query("source == 'hot'")["task"]
        .value_counts(normalize=True)
        .max()
        < 0.6
    )
