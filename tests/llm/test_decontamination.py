"""Test benchmark decontamination with injected leaks and a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from barloom.llm import queries
from barloom.llm.decontamination import drop_leaks, find_leaks
from barloom.llm.latent_index import RetrievalConfig, right_singular_vectors
from barloom.llm.subsequences import longest_common_subsequences
from barloom.llm.tables import BENCHMARK
from barloom.llm.words import tokenize_alphanumeric
from tests.comparing import run_sql
from tests.llm.made_up import documents, replace_words, fail_first_attempt, prose
from tests.made_up import with_row_counter


def longest_common_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row[:]
        for j, right_word in enumerate(right):
            row[j + 1] = max(
                prev_row[j] + (left_word == right_word), prev_row[j + 1], row[j]
            )
    return row[-1]


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), BENCHMARK.schema)


def leak_pairs(leaks_df) -> set[tuple[int, int]]:
    rows = leaks_df.select("doc_id", "item_id").collect()
    assert len(rows) == len(set(rows))
    return set(rows)


def test_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(1)
    patterns = rng.integers(1, 6, (60, 10))
    regions = rng.integers(0, 9, (60, 30))
    patterns[::2, 6:] = 0
    spans = rng.integers(8, 16, 60)
    lengths, starts = longest_common_subsequences(
        patterns, regions, spans, np.full(60, 5)
    )
    for pattern, region, span, length, start in zip(
        patterns, regions, spans, lengths, starts
    ):
        lcs_by_start = [
            longest_common_length(pattern[pattern > 0], region[i : i + span])
            for i in range(30)
        ]
        assert length == (max(lcs_by_start) if max(lcs_by_start) >= 5 else 0)
        assert not length or lcs_by_start[start] == length


def test_randomised_svd_recovers_leading_singular_vectors():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 80)) * 0.8 ** np.arange(80)
    basis = right_singular_vectors(
        lambda probe: matrix.T @ (matrix @ probe), 80, 6, seed=1
    )
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(matrix).Vh[:6] @ basis), np.eye(6), atol=1e-3
    )


def test_detects_injected_leaks_without_false_positives(spark):
    items = [prose(16, 1), prose(60, 2), prose(400, 3), prose(24, 4), None, "", "ba ke"]
    question_words = items[3].split()
    paraphrase = " ".join(
        "so" if i % 5 in (1, 3) else word for i, word in enumerate(question_words)
    )
    leak_cases = [
        (items[0], 0),
        (f"{prose(50_000, 5)} {items[0]}", 0),
        (f"{prose(37, 6)} “{',\n'.join(items[1].upper().split())}”", 1),
        (f"{replace_words(items[1], 9, 1)} {prose(80, 7)}", 1),
        (" ".join(items[2].split()[100:150]), 2),
        *(
            (" ".join(items[2].split()[start : start + 13]), 2)
            for start in range(200, 212)
        ),
        (f"{paraphrase} {prose(30, 8)} It is forty-two.", 3),
    ]
    reversed_question = " ".join(question_words[::-1])
    fragment = " ".join(items[2].split()[300:312])
    clean_texts = [
        paraphrase,
        "It is forty-two.",
        reversed_question,
        fragment,
        prose(3000, 9),
        None,
        "",
        "ba ke",
    ]
    answer_col = when(col("item_id") == 3, "Forty two")
    docs_df = documents(spark, [text for text, _ in leak_cases] + clean_texts)
    leaks_df = find_leaks(
        docs_df, benchmark(spark, items).withColumn("solution", answer_col), "solution"
    )
    assert leak_pairs(leaks_df) == {
        (doc_id, item_id) for doc_id, (_, item_id) in enumerate(leak_cases)
    }
    assert leaks_df.filter("doc_id = 1").select("first_word", "overlap").first() == (
        50_000,
        1,
    )


@pytest.mark.parametrize(
    ("rank", "shard_bytes"), [(RetrievalConfig.rank, 2**20), (64, 20_000)]
)
def test_recall_against_brute_force(spark, rank, shard_bytes):
    items = [prose(24, seed) for seed in range(300)]
    texts = [
        f"{prose(seed % 40, seed + 1000)} {replace_words(item, seed % 10, seed)} {prose(20, seed + 2000)}"
        for seed, item in enumerate(items)
    ]
    patterns = tokenize_alphanumeric(pa.array(items)).hashes().reshape(len(items), 24)
    expected = set()
    for doc_id, text in enumerate(texts):
        regions = np.tile(
            tokenize_alphanumeric(pa.array([text])).hashes(), (len(items), 1)
        )
        lcs_lengths, _ = longest_common_subsequences(
            patterns, regions, np.full(len(items), 36), 17
        )
        expected |= {(doc_id, item_id) for item_id in np.flatnonzero(lcs_lengths)}
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    leaks_df = find_leaks(
        docs_df, benchmark_df, retrieval=RetrievalConfig(rank), shard_bytes=shard_bytes
    )
    actual = leak_pairs(leaks_df.filter("common_words >= 17"))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 200


def test_shards_share_scan_within_index_size_limit(spark, monkeypatch):
    items = [prose(40, seed) for seed in range(2)]

    def count_scans() -> float:
        docs_df, rows_read = with_row_counter(documents(spark, items))
        assert leak_pairs(
            find_leaks(docs_df, benchmark(spark, items), shard_bytes=50)
        ) == {(0, 0), (1, 1)}
        return rows_read.value / len(items)

    baseline_scans = count_scans()
    monkeypatch.setattr("barloom.llm.decontamination.SCAN_INDEX_BYTES", 1)
    assert count_scans() == baseline_scans + 1


def test_benchmark_leaks_query_matches_sql_substring_search(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    normalise_sql = r"regexp_replace(lower({}.text), '[^\pL\pN]+', '', 'g')".format
    predicate = f"contains({normalise_sql('documents')}, {normalise_sql('benchmark')})"
    expected = run_sql(
        f"SELECT doc_id, item_id FROM documents, benchmark WHERE {predicate}", data_dir
    )
    assert leak_pairs(queries.benchmark_leaks(spark, data_dir)) == set(
        zip(*expected.to_pydict().values())
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_drop_leaks_preserves_clean_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("barloom.llm.tasks.MAX_BROADCAST_ROWS", broadcast_rows)
    item = prose(30, 1)
    edge_case_rows = [
        (None, item, None, None, None),
        (7, item, "xx", "s0", 1),
        (8, None, "xx", "s0", 1),
    ] * 2
    docs_df = documents(spark, [prose(40, 2), item], *edge_case_rows).withColumn(
        "item_id", lit("mine")
    )
    benchmark_df = benchmark(spark, [item]).withColumn("shard", lit("mine"))
    clean_df = drop_leaks(fail_first_attempt(docs_df), benchmark_df.union(benchmark_df))
    assert sorted(clean_df.collect()) == sorted(
        docs_df.filter("doc_id IN (0, 8)").collect()
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [prose(30, 1)]), ([prose(30, 1)], []), ([""], [None])]
)
def test_empty_inputs_return_no_leaks(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).count() == 0
