"""Train the classifiers for all symbols in parallel.

Each symbol's models are trained only on that symbol's rows: at most one per trading day, or three
times that after class balancing. Each symbol is therefore a small unit of work, and the job scales
with the number of symbols.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barloom.columns import BASE_MODELS, SIGNAL_CLASSES, FEATURES, PROBABILITY_COLUMNS
from barloom.learning.balancing import (
    balance_classes,
    oversample_symbol,
    with_smote_draws,
)
from barloom.learning.classifiers import CLASSIFIERS, Hyperparameters
from barloom.learning.groups import (
    FITTING_TASKS_PER_CORE,
    apply_to_groups,
    apply_to_cogroups,
)
from barloom.learning.vectors import feature_matrix
from barloom.operators.scaling import standardize
from barloom.operators.voting import SCORE_TYPE
from barloom.sources.sizing import repartition_by_symbol
from barloom.sources.workspace import materialize

# Sorts each original row before its synthetic rows. Unlike ``row_no``, this needs no extra shuffle.
EXAMPLE_ORDER = ("base_date", "step")


class ModelVariant(NamedTuple):
    """A model type and its hyperparameters."""

    model: str
    how: Hyperparameters


class TrainingData(NamedTuple):
    """All ``scaled`` rows with their ``is_test`` flag, and the ``balanced`` training rows."""

    scaled: DataFrame
    balanced: DataFrame

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.scaled.filter("is_test")


def prepare_training_data(
    split_df: DataFrame, params: Hyperparameters = Hyperparameters()
) -> TrainingData:
    """Standardize a design matrix with a train/test split and balance its training rows.

    Test rows affect neither the scaling statistics nor the balancing.
    """
    scaled_df = materialize(standardize(split_df))
    train_df = repartition_by_symbol(scaled_df.filter("NOT is_test"), split_df)
    return TrainingData(
        scaled_df, balance_classes(train_df, params.neighbours, params.seed)
    )


def train_and_score(
    split_df: DataFrame,
    models: Sequence[str] | Mapping[str, ModelVariant] = BASE_MODELS,
    params: Hyperparameters = Hyperparameters(),
    test_only: bool = False,
    balanced: bool = True,
) -> DataFrame:
    """Scale, balance, fit and score a design matrix with a train/test split in a single pass.

    Equivalent to ``prepare_training_data`` followed by ``fit_and_score``, scoring either all rows
    or only the test rows. If ``balanced`` is set, synthetic rows are generated in the task that
    trains on them.
    """
    variants = _build_variants(models, params)

    def score_symbol(table: pa.Table) -> pa.Table:
        to_score = table.filter(table["is_test"]) if test_only else table
        if not balanced:
            return _build_score_table(
                _select_original_examples(table), to_score, variants
            )
        return _build_score_table(
            oversample_symbol(table, params.neighbours),
            to_score.drop_columns("draws"),
            variants,
        )

    scaled_df = standardize(split_df, keep_unfitted=True)
    input_df = (
        with_smote_draws(scaled_df, params.neighbours, params.seed)
        if balanced
        else scaled_df
    )
    schema = _build_score_schema(scaled_df, variants)
    return apply_to_groups(
        input_df, ["symbol"], score_symbol, schema, FITTING_TASKS_PER_CORE
    )


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    models: Sequence[str] = BASE_MODELS,
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Fit ``models`` per symbol on ``train_df`` and score that symbol's rows in ``scoring_df``.

    Returns a score table (see ``operators.voting``): ``scoring_df`` without its features, plus one
    column per model, which is null for symbols with no training rows. Scoring runs in the task
    that fitted the models, because a forest is several times larger than its training data.
    """
    variants = _build_variants(models, params)
    return apply_to_cogroups(
        to_training_examples(train_df),
        scoring_df,
        ["symbol"],
        lambda examples, to_score: _build_score_table(examples, to_score, variants),
        _build_score_schema(scoring_df, variants),
        FITTING_TASKS_PER_CORE,
    )


def to_training_examples(train_df: DataFrame) -> DataFrame:
    """Select the symbol, sort keys, target and features from balanced or unbalanced training rows."""
    if "step" not in train_df.columns:
        null_step = lit(None).cast("double")
        train_df = train_df.withColumns(
            {"base_date": col("bar_date"), "step": null_step}
        )
    return train_df.select("symbol", *EXAMPLE_ORDER, "target", *FEATURES)


def extract_features_and_labels(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol's features and labels, sorted by date so input order cannot affect a fit."""
    sort_keys = [(name, "ascending") for name in EXAMPLE_ORDER]
    examples = examples.sort_by(sort_keys, null_placement="at_start")
    return feature_matrix(examples), examples["target"].to_numpy()


def _select_original_examples(table: pa.Table) -> pa.Table:
    train_table = table.filter(pc.invert(table["is_test"])).rename_columns(
        {"bar_date": "base_date"}
    )
    return train_table.append_column("step", pa.nulls(len(train_table), pa.float64()))


def _build_variants(
    models: Sequence[str] | Mapping[str, ModelVariant], params: Hyperparameters
) -> dict[str, ModelVariant]:
    if isinstance(models, Mapping):
        return dict(models)
    return {name: ModelVariant(name, params) for name in models}


def _build_score_table(
    examples: pa.Table, to_score: pa.Table, variants: Mapping[str, ModelVariant]
) -> pa.Table:
    (x, y), queries = extract_features_and_labels(examples), feature_matrix(to_score)
    score_table = to_score.drop_columns(FEATURES)
    null_mask = pa.repeat(len(y) == 0, len(queries))
    predictions = {}
    for name, (model, params) in variants.items():
        probabilities = np.zeros((len(queries), len(SIGNAL_CLASSES)))
        if len(y) and len(queries):
            if model not in predictions:
                param_grid = [
                    variant.how
                    for variant in variants.values()
                    if variant.model == model
                ]
                predictions[model] = CLASSIFIERS[model].under_each(
                    x, y, queries, param_grid
                )
            probabilities = predictions[model][params]
        fields = [*probabilities.T, to_score["is_test"].combine_chunks()]
        scores = pa.StructArray.from_arrays(
            fields, [*PROBABILITY_COLUMNS, "held_out"], mask=null_mask
        )
        score_table = score_table.append_column(name, scores)
    return score_table


def _build_score_schema(df: DataFrame, variants: Mapping[str, ModelVariant]) -> str:
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name not in FEATURES
    ]
    return ", ".join(
        [*passthrough_fields, *(f"{name} {SCORE_TYPE}" for name in variants)]
    )
