"""Exact token statistics from a histogram of document lengths.

Each text is tokenized once, and only the document count per length is stored. A corpus of N tokens
has fewer than sqrt(2N) distinct lengths, so the histogram is always small. Its suffix sums give
totals, quantiles and truncation loss at any context limit without rescanning the corpus.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    when,
    zeroifnull,
)

from barloom.llm.tasks import sanitize_utf8
from barloom.operators.running import with_running_sums
from barloom.sources.workspace import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Byte-level BPE pre-tokenization pattern, written to avoid backtracking on long runs.
SPLIT_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s++$|\s+(?!\S)|\s+"
CHUNK_CHARACTERS = 2**16


def token_count(text: Column | str, vocab_path: str | Path | None = None) -> Column:
    """Count the byte-level BPE tokens in the full text, returning 0 for null.

    ``vocab_path`` is a tiktoken ranks file on the driver. It defaults to ``DEFAULT_VOCABULARY`` in
    ``$TOKENIZER_DIR``. Special tokens are encoded as ordinary text.
    """
    vocab_bytes = Path(
        vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_encoding(vocab_bytes).encode_ordinary
        for texts in batches:
            counts = [
                sum(len(encode(chunk)) for chunk in _iter_chunks(text.as_py()))
                for text in texts
            ]
            yield pa.array(counts, pa.int64())

    return count_tokens(sanitize_utf8(text))


def length_histogram(
    docs: DataFrame, vocab_path: str | Path | None = None
) -> DataFrame:
    """Count the ``documents`` at each token ``length`` of the ``text`` column.

    With that length as the context limit, ``longer_documents`` is the number of truncated documents
    and ``tokens_kept`` is the total retained. ``total_documents`` and ``total_tokens`` repeat on
    every row. Duplicate rows are counted, null text has length 0, and empty input returns no rows.
    """
    lengths = docs.select(token_count("text", vocab_path).alias("length"))
    histogram = materialize(
        lengths.groupBy("length").agg(count("*").alias("documents"))
    )
    length = col("length")
    doc_count = col("documents")
    sums = {"tail_documents": doc_count, "tail_tokens": length * doc_count}
    tokens_kept = (
        col("tail_tokens_total") - col("tail_tokens") + length * col("tail_documents")
    )
    return with_running_sums(histogram, [], [length.desc()], sums).select(
        "length",
        "documents",
        (col("tail_documents") - doc_count).alias("longer_documents"),
        tokens_kept.alias("tokens_kept"),
        col("tail_documents_total").alias("total_documents"),
        col("tail_tokens_total").alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return exact nearest-rank quantiles of document length as ``(share, length)`` rows."""
    exact_quantile = col("share").cast("decimal(10,9)")
    rank = greatest(ceil(exact_quantile * col("total_documents")), lit(1))
    cumulative_docs = col("total_documents") - col("longer_documents")
    return (
        histogram.withColumn("share", explode(lit([float(q) for q in quantiles])))
        .filter(rank.between(cumulative_docs - col("documents") + 1, cumulative_docs))
        .select("share", "length")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count ``truncated_documents`` and the tokens kept and lost at each ``context_limit``."""
    limit = col("context_limit")
    length = col("length")
    tail_docs = col("longer_documents") + col("documents")
    tokens_kept = col("tokens_kept") - (length - limit) * tail_docs
    # Use the suffix sums at the smallest length that exceeds the limit.
    length_over_limit = when(length > limit, length)
    return (
        histogram.withColumn("context_limit", explode(lit(list(limits))))
        .groupBy("context_limit", "total_tokens")
        .agg(
            min_by(tail_docs, length_over_limit).alias("reaching"),
            min_by(tokens_kept, length_over_limit).alias("kept"),
        )
        .select(
            "context_limit",
            zeroifnull("reaching").alias("truncated_documents"),
            coalesce("kept", "total_tokens").alias("tokens_kept"),
            zeroifnull(col("total_tokens") - col("kept")).alias("tokens_lost"),
        )
    )


def _load_encoding(vocab_bytes: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, vocab_bytes.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "byte-level BPE",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )


def _iter_chunks(text: str) -> Iterator[str]:
    """Split long text before the last character of a whitespace run, as ``SPLIT_PATTERN`` does."""
    start = 0
    while len(text) - start > CHUNK_CHARACTERS:
        boundary = regex.search(r"\s\S", text, pos=start + CHUNK_CHARACTERS)
        if boundary is None:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
