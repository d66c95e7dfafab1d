"""Gradient checks and held-out accuracy tests for the toxicity and quality classifiers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barloom.llm import queries
from barloom.llm.fitting import TrainingExamples, SampleLimits, sample_labelled_texts
from barloom.llm.quality import fit_quality, train_quality
from barloom.llm.recurrent import ForwardPass, init_weights
from barloom.llm.tables import LABELS
from barloom.llm.toxicity import fit_toxicity, train_toxicity
from tests.llm.made_up import INSULTS, documents, replace_words, junk, prose


def make_examples(texts: list[str], labels: list[int]) -> TrainingExamples:
    return TrainingExamples(
        pa.array(texts), np.array(labels, int), float(np.mean(labels))
    )


def abusive_and_clean(seeds: range) -> TrainingExamples:
    labels = [seed % 4 == 0 for seed in seeds]
    texts = [
        replace_words(prose(20 + s % 200, s), 2 * is_toxic, s, INSULTS)
        for s, is_toxic in zip(seeds, labels)
    ]
    return make_examples(texts, labels)


def good_and_bad(seeds: range) -> TrainingExamples:
    labels = [seed % 4 > 0 for seed in seeds]
    texts = [
        (prose if is_good else junk)(40 + s % 500, s)
        for s, is_good in zip(seeds, labels)
    ]
    return make_examples(texts, labels)


@pytest.fixture(scope="module")
def toxicity():
    return fit_toxicity(abusive_and_clean(range(400)))


@pytest.fixture(scope="module")
def quality():
    return fit_quality(good_and_bad(range(400)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {name: values.shape for name, values in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    d_weights, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits
            values[index] += 1e-7
            numeric_grad = (
                (ForwardPass(weights, inputs, mask).logits - baseline) @ d_logits / 1e-7
            )
            assert gradient[index] == pytest.approx(numeric_grad, abs=1e-4)
    assert not d_inputs[3:, :, 1].any()


def test_classifies_held_out_texts_accurately(toxicity, quality):
    for model, make_dataset in ((toxicity, abusive_and_clean), (quality, good_and_bad)):
        held_out = make_dataset(range(1000, 1300))
        assert (
            np.mean((model.probabilities(held_out.texts) >= 0.5) == held_out.labels)
            >= 0.98
        )


def test_detects_toxicity_in_any_window_of_long_text(toxicity):
    words = prose(20_000, 1).split()
    positions = [0, *range(70, 110), 19_999, 20_000]
    texts = [
        " ".join([*words[:pos], "Grubwit, snarfling!", *words[pos:]])
        for pos in positions
    ]
    *toxic_scores, clean_score = toxicity.probabilities(
        pa.array([*texts, " ".join(words)])
    )
    assert clean_score < 0.5 <= min(toxic_scores)


def test_character_features_generalize_to_unseen_insult_variants(toxicity):
    texts = [
        f"{prose(30, 1)} {word} ba {word}" for word in ("blortheaded", "watermelons")
    ]
    variant_score, unrelated_score = toxicity.probabilities(pa.array(texts))
    assert variant_score > 2 * unrelated_score


def test_quality_score_uses_full_text(quality):
    prefix = prose(1000, 1)
    good, bad = quality.probabilities(
        pa.array([prefix + prose(9000, 2), prefix + junk(9000, 3)])
    )
    assert bad < 0.3 <= good


def test_edge_case_scores_are_valid_and_independent_of_batching(
    spark, toxicity, quality
):
    texts = [None, "", " ", "😀", "x" * 2_000_000, prose(50, 1), prose(50, 1)]
    docs = documents(spark, texts).repartition(3)
    for model in (toxicity, quality):
        scored = sorted(docs.select("doc_id", model.score("text")).collect())
        scores = [score for _, score in scored]
        assert scores == pytest.approx(
            list(model.probabilities(pa.array(texts))), abs=1e-6
        )
        assert scores[:2] == [0, 0]
        assert all(0 <= score <= 1 for score in scores)
        assert docs.limit(0).select(model.score("text")).collect() == []


def test_models_trained_without_labels_reject_nothing(spark):
    docs = documents(spark, [prose(9, 1)])
    labels = spark.createDataFrame([], LABELS.schema)
    scores = (
        train(docs, labels).score("text") for train in (train_toxicity, train_quality)
    )
    assert docs.select(*scores).first() == (0, 0.5)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("texts", [[""] * 10, ["a", ""] * 5, ["same"] * 10])
def test_fit_handles_degenerate_examples(fit, texts):
    (score,) = fit(make_examples(texts, [0, 1] * 5)).probabilities(pa.array(["a b"]))
    assert 0 <= score <= 1


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, ["x" * 999, None, *(f"text {doc_id:03}" for doc_id in range(2, 100))]
    )
    rows = [(doc_id, doc_id % 2, None) for doc_id in range(96)]
    edge_cases = [
        (2, 0, 1),
        (96, None, 1),
        (97, 2, 1),
        (98, 0, 1),
        (98, 1, 1),
        (500, 1, 1),
        (None, 1, 1),
    ]
    labels = spark.createDataFrame(rows + edge_cases, LABELS.schema).withColumn(
        "label", lit("mine")
    )
    full_sample = sample_labelled_texts(
        docs.union(docs), labels, "quality", SampleLimits()
    )
    assert (len(full_sample.texts), full_sample.prior) == (96, 0.5)
    capped_sample = sample_labelled_texts(
        docs, labels, "quality", SampleLimits(rows=30, text_bytes=160)
    )
    assert len(capped_sample.texts) in (40, 41)
    assert set(capped_sample.texts.to_pylist()) < set(full_sample.texts.to_pylist()) - {
        "x" * 999
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_on_supplied_documents(spark, supplied, query, label):
    data_dir = str(supplied / "sf0.1")
    held_out_df = query(spark, data_dir).where("held_out")
    scored = held_out_df.join(LABELS.read(spark, data_dir), "doc_id").toPandas()
    assert (scored["predicted"] == scored[label]).groupby(
        scored[label]
    ).mean().min() >= 0.9
    train_labels = queries.training_labels(spark, data_dir).toPandas()
    assert set(scored["doc_id"]).isdisjoint(train_labels["doc_id"])
