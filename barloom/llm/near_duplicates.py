"""Near-duplicate detection using bottom-k sketches from a single hash function.

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Build an inverted index of sketch values to find overlapping sketches. Near duplicates share
   most of their values, so indexing only each document's rarest few (prefix filtering) finds every
   pair, and a passage repeated across many documents produces no posting list.
3. Filter candidates by the union sketch's similarity estimate, then verify on the full sets.

Posting lists are never expanded into pairs. A long list is split into blocks that are first linked
internally, which connects a very large group of near duplicates in linear time. Only documents
left outside the largest component are then compared with every block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.learning.groups import apply_to_groups
from barloom.llm.components import connected_components
from barloom.llm.id_filters import drop_ids, keep_ids
from barloom.llm.sketches import SimilarityConfig, link_tile, shingle_sets
from barloom.llm.tasks import (
    broadcast_if_small,
    materialize_compacted,
    aggregate_for_skew_join,
)
from barloom.llm.words import slices
from barloom.sources.workspace import materialize

BLOCK_DOCUMENTS = 256
# When sizing blocks, a long document counts as one document per this many shingles.
SHINGLES_PER_SLOT = 4096


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows whose shingle sets are similar, directly or transitively.

    Returns one row per document with ``n_shingles``, ``component_id`` (the smallest id in its
    cluster), ``kept`` (whether it has that id) and ``n_rows``. Text is split on ASCII whitespace
    with A-Z lowercased, and shingles are compared by 64-bit hash.

    Null or blank text matches nothing. Rows sharing an id are treated as one document, with the
    links of all its texts and the shingle count of the largest. Rows with a null id and any other
    columns are ignored. ``docs_per_block`` bounds the work per task and does not affect results.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, config))
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = materialize_compacted(_find_exact_duplicates(non_empty))
    duplicate_keys = broadcast_if_small(
        exact_duplicates.select("doc_id", "fingerprint")
    )
    members = materialize_compacted(
        _build_candidate_pools(
            non_empty.join(duplicate_keys, duplicate_keys.columns, "left_anti"), config
        )
    )
    links = _find_verified_links(members, texts, config, docs_per_block)
    components = connected_components(
        links.union(exact_duplicates.select("doc_id", "original"))
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows"))
        .transform(_with_component, components)
        .select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            (col("component") == col("doc_id")).alias("kept"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Null-id rows are all kept.
    """
    clusters = find_near_duplicates(docs, config)
    affected_ids = materialize_compacted(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    deduped = drop_ids(docs, affected_ids.select("doc_id"))
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows = keep_ids(docs, repeated_ids)
        first_row = min_by(struct("*"), struct("text", to_json(struct("*"))))
        deduped = deduped.unionByName(
            rows.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
        )
    return deduped.to(docs.schema.toNullable())


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for rows in slices(batch["text"]):
            yield batch["doc_id"][rows], list(
                shingle_sets(batch["text"][rows], config.shingle_words)
            )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hash_sets in _iter_shingle_sets(batches, config):
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": [len(hashes) for hashes in hash_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in hash_sets
                    ],
                    "sketch": [hashes[: config.sketch_size] for hashes in hash_sets],
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hash_sets in _iter_shingle_sets(batches, config):
            yield pa.record_batch({"doc_id": ids, "shingles": hash_sets})

    return texts.distinct().mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an ``original`` that has a smaller id."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    originals = aggregate_for_skew_join(
        fingerprints, ["fingerprint"], original=F.min("doc_id"), count=count("*")
    )
    return fingerprints.join(originals.filter("count > 1"), "fingerprint").filter(
        "doc_id > original"
    )


def _build_inverted_index(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each document by its rarest sketch values: one more than a near duplicate could lack.

    Most documents have more unshared values than that and are left out of the index.
    """
    sketch_values = sketches.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    shared_values = aggregate_for_skew_join(
        sketch_values, ["value"], count=count("*")
    ).filter("count > 1")
    numerator, denominator = config.ratio
    max_differences = expr(f"n_shingles * {denominator - numerator} DIV {numerator}")
    max_misses = least(max_differences, lit(config.tolerated_misses()))
    min_overlap = least("n_shingles", lit(config.sketch_size)) - max_misses
    prefixes = (
        sketch_values.join(shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(sort_array(collect_set(struct("count", "value"))).alias("shared"))
        .withColumn("length", (size("shared") - min_overlap + 1).cast("int"))
        .filter("length > 0")
        .select(
            "doc_id", "n_shingles", F.slice("shared.value", 1, "length").alias("listed")
        )
    )
    return materialize_compacted(prefixes).select(
        "doc_id", "n_shingles", explode("listed").alias("value")
    )


def _build_candidate_pools(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge posting lists into candidate pools keyed by each list's smallest document id.

    Near duplicates share dozens of lists. Pooling avoids shuffling a shingle set once per list.
    """
    postings = _build_inverted_index(sketches, config)
    posting_stats = aggregate_for_skew_join(
        postings, ["value"], pool=F.min("doc_id"), length=count("*")
    )
    return (
        postings.join(posting_stats.filter("length > 1"), "value")
        .groupBy("pool", "doc_id")
        .agg(
            collect_set("value").alias("listed"),
            ceil(F.max("n_shingles") / SHINGLES_PER_SLOT).alias("places"),
        )
    )


def _find_verified_links(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, docs_per_block: int
) -> DataFrame:
    """Return links that connect all near duplicates within each pool."""
    candidate_texts = keep_ids(texts, members.select("doc_id").distinct())
    shingles = materialize(_compute_shingle_sets(candidate_texts, config))
    max_misses = config.tolerated_misses()

    def link_tiles(tiles: DataFrame) -> DataFrame:
        return apply_to_groups(
            tiles.select("pool", "tile", "block", "doc_id", "component", "listed").join(
                shingles, "doc_id"
            ),
            ["pool", "tile"],
            lambda tile: link_tile(tile, config, max_misses),
            "node long, root long",
        )

    block_counts = aggregate_for_skew_join(
        members, ["pool"], blocks=ceil(F.sum("places") / docs_per_block)
    )
    members = materialize_compacted(members.join(block_counts, "pool"))
    intra_block_links = link_tiles(_build_single_block_tiles(members))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.count() == 0:
        return intra_block_links
    components = connected_components(intra_block_links)
    clustered_members = materialize_compacted(
        _with_component(multi_block_members, components)
    )
    return components.union(
        link_tiles(_build_block_pair_tiles(clustered_members, docs_per_block))
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Multi-block pools are hashed with two salts so blocks overlap."""
    salts = sequence(lit(1), least("blocks", lit(2)))
    return (
        members.withColumn("deal", explode(salts))
        .withColumn("block", _hash_to_block("blocks", "deal"))
        .withColumns({"tile": array("deal", "block"), "component": col("doc_id")})
    )


def _build_block_pair_tiles(members: DataFrame, docs_per_block: int) -> DataFrame:
    """Build tiles that compare documents outside a pool's largest component with the whole pool.

    Those documents are assigned to the pool's first blocks, and the largest component to the rest.
    """
    layout = aggregate_for_skew_join(
        members.groupBy("pool", "component").agg(F.sum("places").alias("places")),
        ["pool"],
        largest=F.max(struct("places", "component"))["component"],
        outer=ceil((F.sum("places") - F.max("places")) / docs_per_block),
        inner=ceil(F.max("places") / docs_per_block),
    ).filter("outer > 0")
    in_largest = col("component") == col("largest")
    n_outer = col("outer")
    block = when(in_largest, n_outer + _hash_to_block("inner")).otherwise(
        _hash_to_block("outer")
    )
    n_pairs = when(in_largest, n_outer).otherwise(n_outer + col("inner"))
    return (
        members.join(layout, "pool")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .withColumn("tile", sort_array(array("block", "partner")))
    )


def _hash_to_block(n_blocks_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("pool", "doc_id", *salt_cols), col(n_blocks_col))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "doc_id")
    joined = rows.join(roots, "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")
