"""Shared training utilities for the small models: bounded sampling and an optimiser."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_if,
    from_json,
    lit,
    octet_length,
    xxhash64,
)

from barloom.llm.tasks import sanitize_utf8
from barloom.sources.workspace import cached

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the rows and bytes of text in a classifier's training sample."""

    rows: int = 4000
    text_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts with binary labels, and the smoothed positive rate of all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @property
    def smaller_class(self) -> int:
        """The number of examples in the minority class."""
        return int(np.bincount(self.labels, minlength=2).min())

    @property
    def weights(self) -> np.ndarray:
        """Sample weights with mean 1 that restore the class proportions from before sampling."""
        class_fractions = np.bincount(self.labels, minlength=2)[self.labels] / len(
            self.labels
        )
        return np.where(self.labels, self.prior, 1 - self.prior) / class_fractions


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> TrainingExamples:
    """Draw a stratified sample of training texts by id hash, independent of partitioning.

    Non-binary labels, conflicting labels and labels with no matching document are ignored, and
    duplicate rows count once. Texts that exceed the remaining byte budget are skipped, not truncated.
    """
    valid_labels_df = (
        labels_df.filter(col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw"))
    )
    with cached(valid_labels_df):
        n_positive, n_total = valid_labels_df.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        class_dfs = (valid_labels_df.filter(col("label") == value) for value in (0, 1))
        sampled_df = reduce(
            DataFrame.union, (df.orderBy("draw").limit(limits.rows) for df in class_dfs)
        )
        texts_df = (
            docs_df.select("doc_id", "text")
            .join(broadcast(sampled_df), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min(sanitize_utf8("text")).alias("text"))
        )
        with cached(texts_df):
            sizes = texts_df.select("draw", "label", octet_length("text")).collect()
            selected_draws = from_json(
                lit(str(_select_draws_within_budget(sizes, limits.text_bytes))),
                "array<long>",
            )
            sample = (
                texts_df.filter(array_contains(selected_draws, col("draw")))
                .toArrow()
                .sort_by("draw")
            )
    prior = (n_positive + 0.5) / (n_total + 1)
    return TrainingExamples(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), prior
    )


def _select_draws_within_budget(
    sizes: list[tuple[int, int, int]], max_bytes: int
) -> list[int]:
    remaining_bytes = [max_bytes, max_bytes]
    draws = []
    for draw, label, size in sorted(sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            draws.append(draw)
    return draws


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Gradient descent with adaptive moments (Kingma and Ba, 2015), updating weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient descent step, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
