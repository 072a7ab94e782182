from random import Random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.byte_cnn import ByteCnn
from forecourt.llm.inputs import read_documents
from forecourt.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from forecourt.llm.queries import language_id
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, corpus_frame

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "ab": ["abc", "de", "fgh"],
    "ba": ["cba", "ed", "hgf"],
    "ru": ["жи", "да", "но"],
}
TRAINING = LanguageTrainingConfig(sample_documents=60, steps=150)


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def rows():
    languages = ["ab"] * 300 + ["ba"] * 40 + ["ru"] * 3
    labelled_rows = [
        (n, generate_text(lang, 40, n), None, lang) for n, lang in enumerate(languages)
    ]
    return (
        labelled_rows
        + labelled_rows[:1] * 50
        + [(1, "123", None, "xx"), (2, None, None, "yy"), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_language_model(corpus_frame(spark, rows), TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn(3, (1, 3), 4, 5, seed=1)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 257, (6, 12))
    classes = rng.integers(0, 3, 6)

    def perturbed_loss(name, delta):
        network.weights[name] += delta
        probabilities = network.predict(windows)[np.arange(6), classes]
        network.weights[name] -= delta
        return -np.log(probabilities).mean()

    for name, gradient in network.gradients(windows, classes).items():
        delta = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (perturbed_loss(name, delta) - perturbed_loss(name, -delta)) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.01)


def test_model_learns_rare_languages_and_byte_order(model):
    assert model.languages == ("ab", "ba", "ru")
    predictions = model.predict(
        pa.array([generate_text(lang, 5, seed=999) for lang in model.languages])
    )
    assert predictions.field("lang_pred").to_pylist() == list(model.languages)


def test_prediction_uses_full_text_not_just_prefix(model):
    (prediction,) = model.predict(
        pa.array([generate_text("ab", 3000) + generate_text("ba", 9000)])
    ).to_pylist()
    assert prediction == {"lang_pred": "ba", "score": pytest.approx(0.75, abs=0.03)}


def test_training_is_independent_of_row_order(spark, rows, model):
    retrained = train_language_model(corpus_frame(spark, rows[::-1], 5), TRAINING)
    assert np.array_equal(
        retrained.network.weights["output"], model.network.weights["output"]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "123 ... 😀")]
    actual = identify_languages(corpus_frame(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.lang_pred == "und") for row in actual
    ) == sorted_rows(expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )


def test_empty_tables(spark, model):
    assert identify_languages(corpus_frame(spark, []), model).isEmpty()
    untrained = train_language_model(corpus_frame(spark, []))
    assert sorted_rows(
        identify_languages(corpus_frame(spark, [(1, "abc")]), untrained)
    ) == [(1, "und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = language_id(spark, data_dir).join(
        read_documents(spark, data_dir).drop("text"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions_df.collect()
                if row.held_out
            ]
        )
        > 0.98
    )
