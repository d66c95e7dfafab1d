"""Test ID filters against in-memory membership checks."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from barloom.llm.id_filters import drop_ids, keep_ids, prefilter_by_ids
from tests.llm.made_up import documents

LISTED_IDS = [*range(0, 400, 3), 3, -1]


@pytest.mark.parametrize(
    "listed", [LISTED_IDS, [*LISTED_IDS, None], []], ids=["some", "null", "none"]
)
@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"),
    [(1000, 1), (-1, 2**20), (-1, 2)],
    ids=["broadcast", "sparse filter", "crowded filter"],
)
def test_id_filters_are_exact_for_every_join_strategy(
    spark, monkeypatch, broadcast_rows, filter_words, listed
):
    monkeypatch.setattr("barloom.llm.tasks.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("barloom.llm.id_filters.FILTER_WORDS", filter_words)
    edge_case_rows = [
        (None,) * 5,
        (3, "", None, None, None),
        (4, "", None, None, None),
    ] * 2
    conflicting_cols = {name: lit("mine") for name in ("id", "word", "bits", "a.b")}
    docs_df = documents(spark, ["text"] * 300, *edge_case_rows).withColumns(
        conflicting_cols
    )
    ids_df = spark.createDataFrame([(doc_id,) for doc_id in listed], "doc_id int")
    rows = docs_df.collect()
    matched_counts = Counter(row for row in rows if row.doc_id in listed)
    assert Counter(keep_ids(docs_df, ids_df).collect()) == matched_counts
    assert (
        Counter(drop_ids(docs_df, ids_df).collect()) == Counter(rows) - matched_counts
    )


def test_prefilter_has_low_false_positive_rate(spark):
    ids_df, unmatched_df = (
        spark.range(*bounds).toDF("doc_id") for bounds in ((2_000_000,), (-100_000, 0))
    )
    assert prefilter_by_ids(unmatched_df, ids_df, "left_semi").count() < 1000
