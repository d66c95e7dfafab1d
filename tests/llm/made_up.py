"""Generators for small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from random import Random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.tables import DOCUMENTS

SYLLABLES = "ba ke li mo nu pa re si to vu da fe gi ho ju lé".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))
# Placeholders for toxic words.
INSULTS = ("grubwit", "grubwitted", "snarfling", "snarflings", "blorthead")


def words(count: int, seed: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural language frequencies."""
    return Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=count)


def prose(count: int, seed: int) -> str:
    """Generate a text of ``count`` words."""
    return " ".join(words(count, seed))


def replace_words(
    text: str, num_edits: int, seed: int, replacements: Sequence[str] = VOCABULARY
) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    tokens, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(replacements)
    return " ".join(tokens)


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: a link list, symbol noise or repeated words."""
    tokens = words(count, seed)
    repeated_tokens = sorted(tokens[: count // 10] * 10)
    return (" | ".join(tokens), "$$$ ".join(tokens), " ".join(repeated_tokens))[
        seed % 3
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build documents with IDs from 0 across three sources, then append ``extra_rows`` as is."""
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, *extra_rows], DOCUMENTS.schema)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(fail_once, df.schema)
