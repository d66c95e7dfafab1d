"""Extract the main text of web pages with a conditional random field over the DOM tree.

Each node is labelled as boilerplate, content, or a frame that wraps the content. Unary potentials
depend on the node's kind, attributes and descendant text. Pairwise parent-child potentials add
context, so a short line in an article is kept while a long paragraph in the comments is dropped.
Belief propagation over the tree gives each text block's exact probability of being content.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from barloom.llm.fitting import Adam, Weights
from barloom.llm.page_tree import PageForest, AttributeHint, NodeKind
from barloom.llm.tasks import sanitize_utf8
from barloom.llm.tree_model import group_nodes_by_depth, compute_marginals
from barloom.llm.words import slices

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
TEXT_KINDS = (NodeKind.TEXT, NodeKind.TITLE, NodeKind.HEADING, NodeKind.PARAGRAPH)
TRAINING_STEPS = 120
WEIGHT_DECAY = 1e-4
# Maximum size of a training page. Extraction has no size limit.
MAX_EXAMPLE_BYTES = 2**18


class _ParsedPages:
    """Parsed pages as arrays with one entry per node."""

    def __init__(self, pages: Iterable[str]) -> None:
        forest = PageForest()
        for html in pages:
            forest.add_page(html)
        nodes = np.array(forest.nodes, np.int64).reshape(-1, 6)
        self.parents, depths, self.kinds, hints, text_chars, link_chars = nodes.T
        self.texts = forest.texts
        self.levels = group_nodes_by_depth(depths)
        self.page = np.cumsum(depths == 0) - 1
        self.roots = np.flatnonzero(depths == 0)[self.page]
        self.features = self._features(hints, text_chars, link_chars)

    def below(self, values: np.ndarray, cut: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each subtree. Nodes masked by ``cut`` add nothing to their ancestors."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            nodes = level if cut is None else level[~cut[level]]
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def beliefs(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities of nodes and of parent-child pairs."""
        edge_scores = weights["edges"][self.kinds] + weights["any_edge"]
        return compute_marginals(
            self.parents, self.levels, self.features @ weights["nodes"], edge_scores
        )

    def _inside(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def _features(
        self, hints: np.ndarray, text_chars: np.ndarray, link_chars: np.ndarray
    ) -> np.ndarray:
        likely_boilerplate = (hints > AttributeHint.CONTENT) | (
            self.kinds == NodeKind.MARGIN
        )
        non_link_chars = self.below(text_chars - link_chars, cut=likely_boilerplate)
        link_density = 1 - non_link_chars / np.maximum(
            self.below(text_chars, cut=likely_boilerplate), 1
        )
        text_fraction = np.minimum(non_link_chars / (non_link_chars[self.roots] + 1), 1)
        is_landmark = np.isin(
            self.kinds, (NodeKind.ARTICLE, NodeKind.MAIN)
        ) & ~self._inside(likely_boilerplate)
        landmark_counts = self.below(is_landmark)
        # Text length is informative for containers, but is a weak signal for individual blocks.
        is_container = ~np.isin(self.kinds, TEXT_KINDS)
        container_features = [
            np.log1p(non_link_chars) / 4,
            link_density,
            text_fraction,
            text_fraction > 0.5,
            self.below(self.kinds == NodeKind.TITLE) > 0,
        ]
        columns = [
            *(self.kinds == kind for kind in NodeKind),
            *(feature * is_container for feature in container_features),
            link_density * ~is_container,
            hints == AttributeHint.CONTENT,
            hints & AttributeHint.BOILERPLATE > 0,
            hints & AttributeHint.HIDDEN > 0,
            is_landmark,
            landmark_counts > is_landmark,
            (landmark_counts[self.roots] > 0)
            & (landmark_counts == 0)
            & ~self._inside(is_landmark),
        ]
        return np.array(columns, float).T


@dataclass(frozen=True)
class PageModel:
    """A fitted CRF: node feature weights and parent-child scores for each kind of child."""

    weights: Weights

    def main_text(self, html: Column | str) -> Column:
        """Extract a page's text blocks with content probability above 0.5, in document order.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a
        single space. Null, empty and all-boilerplate pages produce an empty string.
        """

        @arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            chunks = [self.extract(pages[rows].to_pylist()) for rows in slices(pages)]
            return pa.concat_arrays(chunks or [self.extract([])])

        return extract_main_text(sanitize_utf8(html))

    def extract(self, pages: list[str]) -> pa.Array:
        """Extract the main text of each page in an in-memory list."""
        parsed = _ParsedPages(pages)
        blocks = [[] for _ in pages]
        is_content = parsed.beliefs(self.weights)[0][:, CONTENT] > 0.5
        content_nodes = np.flatnonzero(is_content & (parsed.kinds == NodeKind.TEXT))
        for page, node in zip(
            parsed.page[content_nodes].tolist(), content_nodes.tolist()
        ):
            blocks[page].append(parsed.texts[node])
        return pa.array([" ".join(texts) for texts in blocks], pa.string())


def train_page_model(labelled_df: DataFrame, max_examples: int = 1000) -> PageModel:
    """Fit the model on up to ``max_examples`` ``(html, content)`` rows, sampled by hash.

    ``content`` lists the page's main text blocks. Rows with a null are ignored, and duplicate rows
    count once. A model trained on no examples extracts no content.
    """
    examples_df = (
        labelled_df.select("html", "content")
        .filter(
            col("content").isNotNull() & (octet_length("html") <= MAX_EXAMPLE_BYTES)
        )
        .distinct()
        .orderBy(xxhash64("html", "content"))
        .limit(max_examples)
    )
    return fit_page_model(examples_df.collect())


def fit_page_model(examples: list[tuple[str, list[str]]]) -> PageModel:
    """Fit the CRF by maximum likelihood. The loss gradient is expected minus observed counts."""
    pages = _ParsedPages(html for html, _ in examples)
    observed_states = np.eye(len(STATES))[
        _states(pages, [set(content) for _, content in examples])
    ]
    kind_indicators = np.eye(len(NodeKind))[pages.kinds].T
    observed_pairs = (
        observed_states[pages.parents, :, None] * observed_states[:, None, :]
    )
    observed_pairs[pages.kinds == NodeKind.ROOT] = 0
    weights = {
        "nodes": np.zeros((pages.features.shape[1], len(STATES))),
        "edges": np.zeros((len(NodeKind), len(STATES), len(STATES))),
        "any_edge": np.zeros((len(STATES), len(STATES))),
    }
    optimiser = Adam(weights)
    for learning_rate in np.linspace(0.5, 0, TRAINING_STEPS):
        expected_states, expected_pairs = pages.beliefs(weights)
        edge_gradient = np.tensordot(
            kind_indicators, expected_pairs - observed_pairs, 1
        )
        node_gradient = pages.features.T @ (expected_states - observed_states)
        gradients = {
            "nodes": node_gradient,
            "edges": edge_gradient,
            "any_edge": edge_gradient.sum(axis=0),
        }
        decay = WEIGHT_DECAY * len(examples)
        optimiser.step(
            {name: gradients[name] + decay * weights[name] for name in weights},
            learning_rate,
        )
    return PageModel(weights)


def _states(pages: _ParsedPages, content_blocks: list[set[str]]) -> np.ndarray:
    """Derive node labels from the content blocks, whose lowest common ancestor is also content."""
    is_content = [
        text in content_blocks[page] for page, text in zip(pages.page, pages.texts)
    ]
    content_counts = pages.below(np.array(is_content))
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    is_container = ~np.isin(pages.kinds, (*TEXT_KINDS, NodeKind.ROOT))
    states[
        pages.parents[
            is_container
            & (content_counts > 0)
            & (content_counts == content_counts[pages.roots])
        ]
    ] = FRAME
    return states
