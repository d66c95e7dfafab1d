"""Filter documents against a table of ids while shuffling as little text as possible.

The id table is broadcast if its row count is small enough. Otherwise, a fixed-size Bloom filter is
built from it and broadcast instead. Only documents that pass the filter enter the shuffle join,
which removes false positives. Results are exact either way.

The false positive rate is about 7% at ten million ids. Beyond fifty million, most non-matching
documents pass the filter and the plan degrades to a plain shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from barloom.llm.tasks import fits_broadcast

# Maximum Bloom filter size in 64-bit words. Each id sets two bits in a single word.
FILTER_WORDS = 2**20


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in the materialized ``ids`` table, using a null-safe join."""
    if fits_broadcast(ids):
        return _join_on_ids(docs, broadcast(ids), "left_semi")
    return _join_on_ids(prefilter_by_ids(docs, ids, "left_semi"), ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the complement of ``keep_ids``. Scans ``docs`` twice if ``ids`` is not broadcast."""
    if fits_broadcast(ids):
        return _join_on_ids(docs, broadcast(ids), "left_anti")
    false_positives = _join_on_ids(
        prefilter_by_ids(docs, ids, "left_semi"), ids, "left_anti"
    )
    return prefilter_by_ids(docs, ids, "left_anti").union(false_positives)


def prefilter_by_ids(docs: DataFrame, ids: DataFrame, join_type: str) -> DataFrame:
    """Return possible Bloom filter matches ("left_semi") or definite non-matches ("left_anti")."""
    word_index = pmod(xxhash64(col("doc_id").cast("long")), lit(FILTER_WORDS))
    first_bit, second_bit = (
        expr(f"shiftleft(1L, hash(bigint(doc_id), {n}) & 63)") for n in (1, 2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    might_contain = (bloom["word"] == word_index) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    return docs.join(broadcast(bloom), might_contain, join_type)


def _join_on_ids(docs: DataFrame, ids: DataFrame, join_type: str) -> DataFrame:
    join_keys = ids.select(col("doc_id").alias("id"))
    return docs.join(join_keys, join_keys["id"].eqNullSafe(col("doc_id")), join_type)
