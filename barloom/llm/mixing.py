"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

1. Each source gets a target: its weighted share of the budget, capped at a number of epochs.
2. The budget is split into equal-sized blocks of words. Blocks are allocated to sources by highest
   quotient, then to each source's shards in the same way, so every quota is an integer.
3. Each shard's documents are put in seeded random order and treated as a circular sequence of
   blocks. The quota is one contiguous range from a seeded start block, so at most two documents
   per shard are truncated.

Large sources are split into multiple shards, so no task holds one in full. Single-task steps see
only a few rows per source, or a few rows per shard of one source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.llm.tasks import broadcast_if_small
from barloom.sources.workspace import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture size and sampling settings.

    The mixture is ``budget`` times the corpus size and uses each word at most ``epochs`` times.
    """

    budget: float = 1.5
    epochs: int = 2
    block_words: int = 32
    shard_documents: int = 1000
    seed: int = 42


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Compute how many words to sample from each ``(doc_id, source, text)`` document.

    ``weights`` is a ``(source, weight)`` table, or a sequence assigned round-robin to the sources
    in code point order. Sources without a positive weight contribute nothing.

    Returns one row per document with its ``size`` in words, its source's ``source_size`` and
    ``target``, the number of words ``taken`` (including repeats), its ``source`` and ``shard``,
    and the shard's ``quota`` in blocks.

    Null text has size 0. A null source is treated as its own source and sorts last. Rows are
    deduplicated on id, source and size, with null treated as a valid id. Other columns are ignored.
    """
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        "doc_id", struct("source").alias("origin"), _document_size()
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / config.shard_documents).alias("shards"),
    )
    sources = _with_targets(_with_weights(sources, weights), config)
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / config.block_words
    ).cast("long")
    sources = materialize(sources.withColumn("house", total_blocks))
    sources = materialize(apportion(sources, [], "origin", "target", "house", "blocks"))

    sharded_docs = _assign_shards(doc_sizes, sources, config)
    shards = sharded_docs.groupBy("origin", "shard").agg(
        F.sum("size").alias("shard_size")
    )
    shards = materialize(shards.join(sources, "origin"))
    shards = apportion(shards, ["origin"], "shard", "shard_size", "blocks", "quota")
    return _select_blocks(sharded_docs.join(shards, ["origin", "shard"]), config)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Build the mixture, with one row for each document copy selected by ``plan_mixture``.

    Adds or replaces ``copy`` (1-based) and ``n_words``. If a quota ends inside a document, the
    ``text`` of its last copy is truncated to ``n_words``. Among duplicate rows of a document, the
    one whose text sorts first is used.
    """
    plan = plan_mixture(docs, weights, config).filter("taken > 0")
    size, taken = col("size"), col("taken")
    copies = plan.withColumn(
        "copy", explode(sequence(lit(1), ceil(taken / size)))
    ).select(
        struct("doc_id", "source", "size").alias("key"),
        "copy",
        least(taken - (col("copy") - 1) * size, size).alias("n_words"),
    )
    join_key = struct("doc_id", "source", _document_size())
    row_num = row_number().over(Window.partitionBy("key").orderBy("row.text"))
    ranked_docs = docs.select(
        join_key.alias("key"), struct("*").alias("row")
    ).withColumn("place", row_num)

    n_words = col("n_words")
    tokens = regexp_extract_all(
        "row.text", lit(f"([^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*)")
    )
    truncated_text = array_join(F.slice(tokens, 1, n_words.cast("int")), "")
    text = when(n_words < col("key.size"), truncated_text).otherwise(col("row.text"))
    row = col("row").withField("text", text).withField("copy", col("copy"))
    mixed_docs = ranked_docs.filter("place = 1").join(copies, "key")
    return mixed_docs.select(row.withField("n_words", n_words).alias("row")).select(
        "row.*"
    )


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    total_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: each row's Sainte-Lague allocation of its group's ``total_col``.

    Units go to the highest quotients ``weight / 1``, ``weight / 3``, ``weight / 5`` and so on, with
    ties broken by ascending ``id_col``. For a group of n rows, the result equals the rounded shares
    of a total within n/2 units of the actual one, so only a few quotients per row need ranking.
    """
    window = Window.partitionBy(*group_cols)
    keys = [*group_cols, id_col]
    share = zeroifnull(try_divide(weight_col, F.sum(weight_col).over(window)))
    margin = count("*").over(window) / 2
    bounds = df.withColumns(
        {
            "sure": greatest(floor(share * (col(total_col) - margin)), lit(0)),
            "most": ceil(share * (col(total_col) + margin)),
        }
    )
    quotient = col(weight_col) / (2 * col("seat") - 1)
    extra_units = (
        bounds.withColumn("open", col(total_col) - F.sum("sure").over(window))
        .filter("most > sure")
        .withColumn("seat", explode(sequence(col("sure") + 1, "most")))
        .withColumn("rank", row_number().over(window.orderBy(quotient.desc(), id_col)))
        .groupBy(*keys)
        .agg(count_if(col("rank") <= col("open")).alias("won"))
    )
    joined = bounds.join(extra_units, keys, "left")
    return joined.select(
        *df.columns, (col("sure") + zeroifnull("won")).alias(output_col)
    )


def _document_size() -> Column:
    word_count = regexp_count(coalesce("text", lit("")), lit(f"[^{WHITESPACE_CHARS}]+"))
    return word_count.cast("long").alias("size")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        by_origin = weights.groupBy(struct("source").alias("origin"))
        sources = sources.join(
            by_origin.agg(F.max("weight").alias("weight")), "origin", "left"
        )
    else:
        source_idx = (
            row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
        )
        sources = sources.withColumn(
            "weight", get(lit(list(weights)), source_idx % len(weights))
        )
    return sources.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over source caps (water-filling).

    Sources saturate in order of cap per unit weight. Each row computes the remaining words per unit
    weight assuming all preceding sources are saturated. The maximum of these is the final level.
    """
    cap = when(col("weight") > 0, col("source_size") * float(config.epochs)).otherwise(
        0.0
    )
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(try_divide(cap, "weight"), "origin")
    budget = config.budget * F.sum("source_size").over(global_window)
    allocated = F.sum(cap).over(fill_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    level = zeroifnull(F.max("level").over(global_window))
    return (
        sources.withColumn("level", try_divide(budget - allocated, remaining_weight))
        .withColumn("target", least(cap, level * col("weight")))
        .drop("level")
    )


def _assign_shards(
    doc_sizes: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    doc_hash = xxhash64(lit(config.seed), "doc_id")
    return doc_sizes.join(
        broadcast_if_small(sources.select("origin", "shards")), "origin"
    ).select(
        "doc_id",
        "size",
        # Rebuild the struct, or Spark would reuse a shuffle join's partitioning and keep all of a
        # source's shards in one partition.
        struct("origin.source").alias("origin"),
        doc_hash.alias("draw"),
        pmod(doc_hash, col("shards")).alias("shard"),
    )


def _select_blocks(sharded_docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Select each shard's quota as a circular range and count the words taken per document."""
    size = col("size")
    ring_size = greatest("shard_size", lit(1))
    shard_window = Window.partitionBy("origin", "shard").orderBy(
        "draw", "doc_id", "size"
    )
    first_block = pmod(
        xxhash64(lit(config.seed), "origin", "shard"),
        ceil(ring_size / config.block_words),
    )
    quota_words = least(
        col("quota") * config.block_words, col("shard_size") * config.epochs
    )
    start = pmod(
        F.sum(size).over(shard_window) - size - first_block * config.block_words,
        ring_size,
    )

    def count_taken(offset: Column) -> Column:
        """Count the words taken from the ring's first ``offset`` positions, including repeats."""
        return floor(quota_words / ring_size) * offset + least(
            quota_words % ring_size, offset
        )

    # The document containing the start of the range wraps around the end of the ring.
    end = col("start") + size
    overflow = greatest(end - ring_size, lit(0))
    return sharded_docs.withColumn("start", start).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (
            count_taken(end - overflow)
            - count_taken(col("start"))
            + count_taken(overflow)
        ).alias("taken"),
        "origin.source",
        "shard",
        "quota",
    )
