"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries, queries_sql
from barloom.llm.components import connected_components
from barloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from barloom.llm.sketches import (
    PAD_VALUE,
    SimilarityConfig,
    link_tile,
    count_sketch_mismatches,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import documents, replace_words, fail_first_attempt, prose

TRIGRAM_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_components(
    texts: list[str | None], config: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets, width = [], config.shingle_words
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(config.threshold)) * len(
            left | right
        ):
            roots_to_merge = roots[left_id], roots[right_id]
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def collect_components(docs_df, *args) -> list[tuple[int, int, int]]:
    groups_df = find_near_duplicates(docs_df, *args)
    return sorted(groups_df.select("doc_id", "n_shingles", "component_id").collect())


def make_edge_case_corpus() -> list[str | None]:
    """Build a corpus with degenerate texts, near-threshold groups, a chain and a shared passage."""
    base_text = prose(200, 1)
    long_text = prose(6000, 2)
    shared_passage = prose(150, 3)
    unique_words = [f"w{i}" for i in range(400)]
    return [
        *(
            None,
            "",
            " \t\n",
            "",
            None,
            "One",
            "oNE ",
            "one two",
            "É",
            "é",
            "a a a",
            "a " * 7,
        ),
        *(replace_words(base_text, seed % 7, seed) for seed in range(70)),
        *(
            replace_words(long_text, edits, edits)
            for edits in (0, 60, 120, 150, 170, 400)
        ),
        *(f"{shared_passage} {prose(5 + seed, seed + 100)}" for seed in range(40)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 150, 7)),
        # A Jaccard similarity of 17/20 exactly meets the 0.85 threshold; 16/19 is just below it.
        *(" ".join(unique_words[300:end]) for end in (322, 319)),
        *(" ".join(unique_words[350:end]) for end in (371, 368)),
    ]


@pytest.mark.parametrize(
    ("how", "block"),
    [(TRIGRAM_CONFIG, 256), (TRIGRAM_CONFIG, 4), (SimilarityConfig(), 9)],
)
def test_groups_match_brute_force(spark, how, block):
    texts = make_edge_case_corpus()
    assert collect_components(
        documents(spark, texts), how, block
    ) == brute_force_components(texts, how)


def test_near_duplicate_groups_query_matches_sql(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_large_group_uses_bounded_tiles_without_all_pairs_comparison(
    spark, monkeypatch
):
    rows_in_tiles = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, *args):
        assert len(tile) <= 100
        rows_in_tiles.add(len(tile))
        return link_tile(tile, *args)

    monkeypatch.setattr("barloom.llm.near_duplicates.link_tile", link_tile_spy)
    texts = [replace_words(prose(300, 1), 1, seed) for seed in range(1000)]
    assert {
        group
        for _, _, group in collect_components(
            documents(spark, texts), TRIGRAM_CONFIG, 20
        )
    } == {0}
    assert rows_in_tiles.value < 15 * len(texts)


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("barloom.llm.tasks.MAX_BROADCAST_ROWS", broadcast_rows)
    text, other_text = prose(200, 1), prose(200, 2)
    edge_case_rows = [(9, other_text, None, None, None)] * 2 + [
        (None, text, "xx", "s0", 1)
    ]
    docs_df = documents(
        spark, [None, replace_words(text, 1, 1), text, text, "", None], *edge_case_rows
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("kept", "row", "n_rows")}
    )
    deduplicated_df = drop_near_duplicates(fail_first_attempt(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        1,
        4,
        5,
        9,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_components(documents(spark, [])) == []


def test_sketch_mismatches_are_counted_over_bottom_k_of_union():
    rng = np.random.default_rng(1)
    for _ in range(200):
        left, right = (
            np.unique(rng.integers(-20, 20, rng.integers(1, 30))) for _ in "ab"
        )
        padded = np.r_[right, [PAD_VALUE] * 8][None, :8]
        expected = np.isin(np.union1d(left, right)[:8], np.setxor1d(left, right)).sum()
        assert count_sketch_mismatches(left[:8], padded) == [expected]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(1).permutation(20_000).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(-50, -1)),
        (-99, -99),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["node", "root"])).collect()
    )
    assert roots == dict.fromkeys(range(1, 20_000), 0) | dict.fromkeys(
        range(-49, 0), -50
    )
