"""Test token statistics against a Hugging Face tokenizer and NumPy aggregations."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barloom.llm import queries
from barloom.llm.tables import DOCUMENTS
from barloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.made_up import documents, prose

TEXTS = [
    *(None, "", " ", "it's  \n\n 42\x1c指数😀 \t", "<|endoftext|>", "ab" * 50_000),
    *(prose(i % 20, i % 30) for i in range(60)),
    "  \n ".join(prose(40_000, 1).split()),
]


def encoded_lengths(texts) -> np.ndarray:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return np.array(
        [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]
    )


@pytest.fixture(scope="module")
def lengths():
    return encoded_lengths(TEXTS)


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(documents(spark, TEXTS).withColumn("length", lit("mine")))


def test_histogram_counts_and_suffix_sums(histogram, lengths):
    assert sorted(histogram.collect()) == [
        (
            n,
            count,
            (lengths > n).sum(),
            lengths.clip(max=n).sum(),
            len(lengths),
            lengths.sum(),
        )
        for n, count in sorted(Counter(lengths).items())
    ]


def test_quantiles(histogram, lengths):
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(length_quantiles(histogram, probabilities).collect()) == list(
        zip(probabilities, expected)
    )


def test_truncated_totals_for_arbitrary_limits(histogram, lengths):
    limits = [*range(40), 2048, 2**40]
    assert sorted(truncated_totals(histogram, limits).collect()) == [
        (
            n,
            (lengths > n).sum(),
            lengths.clip(max=n).sum(),
            (lengths - n).clip(min=0).sum(),
        )
        for n in limits
    ]


def test_token_count_handles_long_whitespace_run(spark):
    counts_df = documents(spark, [" " * 2_000_000 + "x"]).select(token_count("text"))
    assert counts_df.first()[0] == 2_000_000


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(documents(spark, [])).count() == 0


def test_token_histogram_query_matches_reference_tokenizer(spark, supplied):
    data_dir = str(supplied / "sf0.001")
    expected = Counter(
        encoded_lengths(row.text for row in DOCUMENTS.read(spark, data_dir).collect())
    )
    histogram_df = queries.token_histogram(spark, data_dir)
    assert dict(histogram_df.select("length", "documents").collect()) == expected
