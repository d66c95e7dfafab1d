"""Test vectorised tokenization and hashing against a regex reference."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from barloom.llm.sketches import shingle_sets
from barloom.llm.tasks import sum_over_partitions
from barloom.llm.words import tokenize_alphanumeric, slices, tokenize_whitespace


def tokens_per_document(words) -> list[list[bytes]]:
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(derandomize=True, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x00\xa0😀", max_size=40), max_size=6)
)
def test_whitespace_tokenization_and_hashing(texts):
    words = tokenize_whitespace(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert tokens_per_document(words) == expected
    tokens = [token for doc_tokens in expected for token in doc_tokens]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_token_hashes_depend_on_all_bytes_and_their_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 9999,
        "x" * 9998 + "y",
    ]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes())) == 4


def test_alphanumeric_tokenization_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["“Él”—isn’t 4x4,\xa0«so»…", None, "?!"]))
    assert tokens_per_document(words) == [
        ["él".encode(), b"isn", b"t", b"4x4", b"so"],
        [],
        [],
    ]


def test_slices_split_batch_by_byte_size(monkeypatch):
    monkeypatch.setattr("barloom.llm.words.SLICE_BYTES", 10)
    texts = pa.array(["abcd", None, "efghij", "k" * 35, "l", ""])
    assert list(slices(texts)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slices(texts[:0])) == []


def test_sums_arrays_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("barloom.llm.tasks.PIECE_CELLS", 4)
    monkeypatch.setattr("barloom.llm.tasks.TASKS_PER_SUBTOTAL", 2)

    def update_counts(counts, batch):
        np.add.at(counts.ravel(), batch["id"].to_numpy() % 7, 1)

    total = sum_over_partitions(spark.range(70, numPartitions=5), (3, 5), update_counts)
    assert total.ravel().tolist() == [10] * 7 + [0] * 8


def test_pickled_task_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['barloom'] = None;"
        "task, texts = pickle.load(sys.stdin.buffer); assert len(next(task(texts, 2))) == 2"
    )
    pickled_task = cloudpickle.dumps((shingle_sets, pa.array(["a b c"])))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, check=True, timeout=120
    )
