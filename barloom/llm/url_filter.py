"""Rule-based URL classification with a logistic regression fallback.

The model uses hashed character n-grams of the host and path as features, so it can detect a
predictive word inside an unseen name. It is trained on a small table of labelled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from barloom.llm.fitting import Adam, sigmoid
from barloom.llm.tasks import sanitize_utf8
from barloom.llm.words import (
    tokenize_alphanumeric,
    splitmix64,
    slices,
    expand_group_indices,
)

NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 16
TRAINING_STEPS = 120
WEIGHT_DECAY = 1e-3
# Maximum URL length for training. Scoring accepts URLs of any length.
MAX_EXAMPLE_BYTES = 2048


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with a weight per ``host`` and ``path`` n-gram bucket, and a ``bias``."""

    weights: dict[str, np.ndarray]

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""

        @arrow_udf("double")
        def score_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            logits = np.repeat(self.weights["bias"], len(hosts))
            for part, texts in (("host", hosts), ("path", paths)):
                for rows in slices(texts):
                    url_idx, buckets = _hash_ngrams(texts[rows])
                    np.add.at(logits[rows], url_idx, self.weights[part][buckets])
            return pa.array(sigmoid(logits))

        return score_urls(host, path)


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` that follows.

    The query string and fragment are excluded. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_utf8(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def train_url_model(labelled_urls: DataFrame, max_examples: int = 50_000) -> UrlModel:
    """Fit the model on a sample of at most ``max_examples`` ``(url, blocked)`` rows.

    Duplicates and rows with nulls are dropped. With no examples, every URL scores 0.5.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("int"))
        .filter(col("blocked").isNotNull() & (octet_length("url") <= MAX_EXAMPLE_BYTES))
        .distinct()
        .orderBy(xxhash64("url", "blocked"))
        .limit(max_examples)
        .withColumns(parse_host_and_path("url"))
        .toArrow()
    )
    labels = examples["blocked"].to_numpy()
    ngrams = {
        part: _hash_ngrams(examples[part].combine_chunks()) for part in ("host", "path")
    }
    weights = {part: np.zeros(2**FEATURE_BITS) for part in ngrams} | {
        "bias": np.zeros(1)
    }
    optimiser = Adam(weights)
    for lr in np.linspace(0.2, 0, TRAINING_STEPS):
        logits = np.repeat(weights["bias"], len(labels))
        for part, (url_idx, buckets) in ngrams.items():
            np.add.at(logits, url_idx, weights[part][buckets])
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        gradients = {
            part: np.bincount(buckets, logit_grads[url_idx], 2**FEATURE_BITS)
            + WEIGHT_DECAY * weights[part]
            for part, (url_idx, buckets) in ngrams.items()
        }
        optimiser.step(gradients | {"bias": logit_grads.sum(keepdims=True)}, lr)
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace each ``url``'s ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first listed. With no match,
    ``rule`` is null and the verdict is "block" if the score exceeds ``threshold``, else "allow".
    A null or malformed URL has no n-grams and is scored on the bias alone. No rows are dropped.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(rule.fits(host, path), lit([str(rule), rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(parse_host_and_path("url"))
        .withColumns({"rule": best_match[0], "block_score": model.score(host, path)})
        .withColumn("verdict", coalesce(best_match[1], model_verdict))
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each n-gram within a space-padded word."""
    words = tokenize_alphanumeric(texts)
    text_idx, _ = expand_group_indices(words.counts)
    ngram_text_idx, buckets = [], []
    for size in NGRAM_SIZES:
        word_idx, offsets = expand_group_indices(
            np.maximum(words.ends - words.starts + 3 - size, 0)
        )
        ngram_text_idx.append(text_idx[word_idx])
        buckets.append(
            splitmix64(words.read(words.starts[word_idx] - 1 + offsets, size))
        )
    return np.concatenate(ngram_text_idx), (
        np.concatenate(buckets) >> 64 - FEATURE_BITS
    ).view(np.int64)
