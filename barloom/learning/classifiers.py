"""NumPy implementations of the five classifiers, each trained on a single symbol's rows.

Each is fitted on features ``x`` and labels ``y``, and predicts Hold, Sell and Buy probabilities for
every row of ``queries``. A fitted model is a list of tuples of arrays.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from barloom.columns import SIGNAL_CLASSES, SEED
from barloom.learning.boosting import NewtonTreeBuilder, StumpSearch
from barloom.learning.forests import grow_random_trees
from barloom.learning.trees import (
    EPSILON,
    SplitCriteria,
    Trees,
    bin_features,
    joint_answers,
)
from barloom.learning.vectors import DEFAULT_NUM_NEIGHBOURS, find_nearest_neighbours

TREES_PER_BATCH = 20
# Prediction batch size, measured as boosting rounds times query rows.
ANSWERS_PER_BATCH = 2**12
REUSED_BYTES = 24 * 2**20


class Hyperparameters(NamedTuple):
    """Hyperparameters for class balancing and all five models."""

    max_depth: int = 30
    forest_size: int = 100
    features_per_split: int = 4
    boosting_rounds: int = 100
    boosting_depth: int = 6
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    stumps: int = 50
    neighbours: int = DEFAULT_NUM_NEIGHBOURS
    seed: int = SEED


class Stump(NamedTuple):
    """An AdaBoost decision stump. Both sides predict the same class if there is no useful split."""

    feature: int
    threshold: float
    left_class: int
    right_class: int
    error: float = 0.0
    vote_weight: float = 1.0

    def classes(self, x: np.ndarray) -> np.ndarray:
        """Predict the class of each row."""
        return np.where(
            x[:, self.feature] <= self.threshold, self.left_class, self.right_class
        )


class KnnModel(NamedTuple):
    """The training data and neighbour count of a k-nearest neighbours model."""

    x: np.ndarray
    y: np.ndarray
    neighbours: int


class ClassifierSpec(NamedTuple):
    """A classifier's training function, model component type and prediction function.

    ``length`` names the hyperparameter, if any, that only limits the number of components.
    """

    learn: Callable[[np.ndarray, np.ndarray, Hyperparameters], Iterable[tuple]]
    part: type
    answer: Callable[[list, np.ndarray], np.ndarray]
    length: str | None = None

    def fit(self, x: np.ndarray, y: np.ndarray, how: Hyperparameters) -> list[tuple]:
        """Fit the model and return its components."""
        # After freeing a block this large, glibc keeps smaller ones for reuse. Otherwise it
        # releases NumPy's temporaries to the OS, causing page faults on every iteration.
        np.empty(REUSED_BYTES, np.uint8)
        return list(self.learn(x, y, how))

    def __call__(
        self, x: np.ndarray, y: np.ndarray, queries: np.ndarray, how: Hyperparameters
    ) -> np.ndarray:
        """Fit the model and predict class probabilities for ``queries``."""
        return self.answer(self.fit(x, y, how), queries)

    def under_each(
        self,
        x: np.ndarray,
        y: np.ndarray,
        queries: np.ndarray,
        param_grid: Iterable[Hyperparameters],
    ) -> dict[Hyperparameters, np.ndarray]:
        """Predict for each hyperparameter set, truncating longer boosted models to avoid refitting."""
        if self.length is None:
            return {params: self(x, y, queries, params) for params in param_grid}
        model_cache, predictions = {}, {}
        for params in sorted(param_grid, key=attrgetter(self.length), reverse=True):
            cache_key = params._replace(**{self.length: 0})
            if cache_key not in model_cache:
                model_cache[cache_key] = self.fit(x, y, params)
            predictions[params] = self.answer(
                model_cache[cache_key][: getattr(params, self.length)], queries
            )
        return predictions


def grow_tree(x: np.ndarray, y: np.ndarray, how: Hyperparameters) -> Iterator[Trees]:
    """Fit a single Gini decision tree on all rows and features."""

    def select_all_features(n_nodes: int) -> np.ndarray:
        return np.tile(np.arange(x.shape[1]), (n_nodes, 1))

    sample_counts = np.ones((1, len(y)), np.intp)
    yield grow_random_trees(
        bin_features(x), y, sample_counts, how.max_depth, select_all_features
    )


def grow_forest(x: np.ndarray, y: np.ndarray, how: Hyperparameters) -> Iterator[Trees]:
    """Fit Gini trees on bootstrap samples (Breiman, 2001), in batches sized for the CPU cache."""
    data = bin_features(x)
    rng = np.random.default_rng(how.seed)

    def sample_features(n_nodes: int) -> np.ndarray:
        random_keys = rng.random((n_nodes, x.shape[1]))
        node = np.arange(n_nodes)
        sampled = []
        for _ in range(min(how.features_per_split, x.shape[1])):
            sampled.append(random_keys.argmin(axis=1))
            random_keys[node, sampled[-1]] = np.inf
        return np.column_stack(sampled)

    for batch_start in range(0, how.forest_size, TREES_PER_BATCH):
        batch_size = min(TREES_PER_BATCH, how.forest_size - batch_start)
        bootstrap_idx = rng.integers(len(y), size=(batch_size, len(y)))
        sample_counts = np.array(
            [np.bincount(sample, minlength=len(y)) for sample in bootstrap_idx]
        )
        yield grow_random_trees(data, y, sample_counts, how.max_depth, sample_features)


def forest_probabilities(forest: Iterable[Trees], queries: np.ndarray) -> np.ndarray:
    """Return each query's leaf class probabilities, averaged over all trees."""
    return np.concatenate([batch.answers(queries) for batch in forest]).mean(axis=0)


def boosted_trees(
    x: np.ndarray, y: np.ndarray, how: Hyperparameters
) -> Iterator[Trees]:
    """Fit per-class trees by second-order boosting on softmax log loss (Chen and Guestrin, 2016)."""
    return (trees for trees, _ in iter_boosting_steps(x, y, how))


def iter_boosting_steps(
    x: np.ndarray, y: np.ndarray, how: Hyperparameters
) -> Iterator[tuple[Trees, np.ndarray]]:
    """Yield each boosting round's trees and the updated probabilities for the training rows."""
    y_one_hot = np.ascontiguousarray(one_hot(y).T)
    criteria = SplitCriteria(how.boosting_depth, l2=how.leaf_penalty, min_weight=1.0)
    builder = NewtonTreeBuilder(bin_features(x), len(y_one_hot), criteria)
    margins = np.zeros(y_one_hot.shape)
    probs = softmax(margins.T).T
    for _ in range(how.boosting_rounds):
        trees, leaves = builder.grow(2 * probs * (1 - probs), y_one_hot - probs)
        trees = trees._replace(value=how.learning_rate * trees.value)
        margins += trees.value.take(leaves)
        probs = softmax(margins.T).T
        yield trees, probs.T


def iter_boosting_margins(
    rounds: Iterable[Trees], queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the raw class scores for ``queries``, initially and after each boosting round."""
    margins = np.zeros((len(SIGNAL_CLASSES), len(queries))).T
    yield margins
    for batch in batched(rounds, 1 + ANSWERS_PER_BATCH // (1 + len(queries))):
        for update in joint_answers(batch, queries).reshape(
            len(batch), len(SIGNAL_CLASSES), len(queries)
        ):
            margins = margins + update.T
            yield margins


def boosted_probabilities(rounds: Iterable[Trees], queries: np.ndarray) -> np.ndarray:
    """Return the class probabilities after the final boosting round."""
    *_, margins = iter_boosting_margins(rounds, queries)
    return softmax(margins)


def memorise(x: np.ndarray, y: np.ndarray, how: Hyperparameters) -> Iterator[KnnModel]:
    """Store the training data as a k-nearest neighbours model."""
    yield KnnModel(x, y, how.neighbours)


def neighbour_votes(model: list[KnnModel], queries: np.ndarray) -> np.ndarray:
    """Return the class proportions among each query's nearest neighbours."""
    (knn_model,) = model
    neighbours, _ = find_nearest_neighbours(queries, knn_model.x, knn_model.neighbours)
    return one_hot(knn_model.y[neighbours]).mean(axis=1)


def boosted_stumps(
    x: np.ndarray, y: np.ndarray, how: Hyperparameters
) -> Iterator[Stump]:
    """Fit stumps with exact thresholds, stopping early if one is perfect or no better than chance."""
    search, weights = StumpSearch(x, y), np.ones(len(y))

    def get_majority_class(mask: np.ndarray) -> int:
        class_weights = np.bincount(y, weights * mask)
        class_weights /= class_weights.sum()
        return int((class_weights >= class_weights.max() - EPSILON).argmax())

    for _ in range(how.stumps):
        weights /= weights.sum()
        feature, threshold = search.best_split(weights)
        is_left = x[:, feature] <= threshold
        stump = Stump(
            feature,
            threshold,
            get_majority_class(is_left),
            get_majority_class(is_left if is_left.all() else ~is_left),
        )
        misclassified = stump.classes(x) != y
        if not misclassified.any():
            yield stump
            return
        error = float(weights[misclassified].sum())
        boost_factor = (1 - error) / error * (len(SIGNAL_CLASSES) - 1)
        if boost_factor <= 1 + EPSILON:
            return
        yield stump._replace(error=error, vote_weight=math.log(boost_factor))
        weights[misclassified] *= boost_factor


def stump_votes(stumps: list[Stump], queries: np.ndarray) -> np.ndarray:
    """Return the softmax of the stumps' weighted votes (SAMME; Zhu et al., 2009)."""
    total_weight = math.fsum(stump.vote_weight for stump in stumps)
    votes = np.zeros((len(queries), len(SIGNAL_CLASSES)))
    for stump in stumps:
        votes += one_hot(stump.classes(queries)) * (stump.vote_weight / total_weight)
    return softmax(votes * len(SIGNAL_CLASSES) / (len(SIGNAL_CLASSES) - 1) ** 2)


def one_hot(labels: np.ndarray) -> np.ndarray:
    """One-hot encode class labels along a new last axis."""
    return np.eye(len(SIGNAL_CLASSES))[labels]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


random_forest = ClassifierSpec(grow_forest, Trees, forest_probabilities)
decision_tree = ClassifierSpec(grow_tree, Trees, forest_probabilities)
gradient_boosting = ClassifierSpec(
    boosted_trees, Trees, boosted_probabilities, "boosting_rounds"
)
knn = ClassifierSpec(memorise, KnnModel, neighbour_votes)
adaboost = ClassifierSpec(boosted_stumps, Stump, stump_votes, "stumps")

CLASSIFIERS = {
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "gradient_boosting": gradient_boosting,
    "knn": knn,
    "adaboost": adaboost,
}
