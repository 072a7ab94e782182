"""Tests for toxicity scoring. All insults and example sentences are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.inputs import read_labels
from forecourt.llm.lexicon import STEM_MARKER, LexiconAutomaton, allowed_edits
from forecourt.llm.queries import toxicity_scores
from forecourt.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity
from forecourt.llm.toxicity_training import (
    ToxicityTrainingConfig,
    fit_toxicity,
    train_toxicity_model,
)
from tests.building import frame
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sorted_rows, corpus_frame

LABELS_SCHEMA = "doc_id bigint, toxic int"
TERMS = st.tuples(
    st.text("abé", min_size=1, max_size=9), st.sampled_from(["", STEM_MARKER])
).map("".join)


def edit_distance(term: str, word: str) -> int:
    """Return the Levenshtein distance to the word, or to its closest prefix for a stem term."""
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.removesuffix(STEM_MARKER), 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if term.endswith(STEM_MARKER) else row[-1]


@settings(max_examples=300)
@given(st.lists(TERMS, max_size=6), st.lists(st.text("abéx", max_size=11), max_size=20))
def test_automaton_finds_nearest_term(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words + [term[1:] + "a" for term in terms]:
        distances = [(edit_distance(term, word), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert automaton.match(word) == min(candidates, default=None)


@pytest.fixture(scope="module")
def score():
    config = ToxicityTrainingConfig(known_terms=("nitwit", "blockhead" + STEM_MARKER))
    model = fit_toxicity(pa.array([], pa.string()), np.zeros(0, bool), config)
    return lambda *texts: model.score(pa.array(texts))


def test_detects_misspelled_and_obfuscated_terms(score):
    words = "nitwit NITWIT! nitwt n1tw1t nit*it niiiitwit blokhedded —nitwit…".split()
    assert (score(*(f"you are a {word}" for word in words)) >= THRESHOLD).all()
    assert (score("you are a knit", "block the heading", "717 1717") < 0.1).all()


def test_distinguishes_quotation_from_abuse(score):
    targeted, untargeted, quoted, reported = score(
        "Go away now, you nitwit, and stay there",
        "Go away now, old nitwit, and stay there",
        "The sign read “go away, you nitwit” in red",
        'The witness said that "you nitwit" was shouted',
    )
    assert targeted > untargeted > THRESHOLD > quoted > reported
    unclosed_quote, _ = score(
        'Go away " now, you nitwit, and stay', 'the next text has a " too'
    )
    assert unclosed_quote > THRESHOLD


def test_flags_long_text_ending_in_one_abusive_passage(score):
    assert (
        score(LONG_TEXT + " you nitwit" * 4) > THRESHOLD > score(LONG_TEXT + " nitwit")
    )


def random_comment(rng: Random, n_insults: int) -> str:
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 4))) for _ in range(80)
    ]
    words += rng.choices(["grobnik", "zugface", "zugbrain", "zughead"], k=n_insults)
    return " ".join(rng.sample(words, len(words)) + ["grobnic"] * rng.randrange(4))


def test_learns_lexicon_from_noisy_labels_and_drops_toxic_rows(spark):
    rng = Random(1)
    rows = [(n, random_comment(rng, 4 * (n % 5 == 0))) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (9001, 0),
        (9006, 0),
        (777, 1),
    ]
    docs_df = corpus_frame(spark, rows + EDGE_CASE_ROWS)
    model = train_toxicity_model(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert {"grobnik", "zug" + STEM_MARKER} == {match.term for match in model.weights}
    assert "grobnic" in model.innocent
    assert model == train_toxicity_model(
        docs_df.repartition(5), frame(spark, labels[::-1], LABELS_SCHEMA)
    )

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        [r for r in rows if r[0] % 5] + EDGE_CASE_ROWS
    )


def test_lexicon_excludes_benign_words_from_heavily_duplicated_toxic_page():
    rng = Random(2)
    page = random_comment(rng, 4) + " harmless" * 3
    toxic_texts = [random_comment(rng, 4) for _ in range(40)] + [
        f"{page} {n}" for n in range(400)
    ]
    clean_texts = [random_comment(rng, 0) for _ in range(160)]
    model = fit_toxicity(
        pa.array(toxic_texts + clean_texts), np.arange(600) < len(toxic_texts)
    )
    assert {match.term for match in model.weights} == {"grobnik", "zug" + STEM_MARKER}


def test_empty_tables(spark):
    model = train_toxicity_model(
        corpus_frame(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(corpus_frame(spark, []), model).isEmpty()
    scores = [
        row.score
        for row in score_toxicity(corpus_frame(spark, EDGE_CASE_ROWS), model).collect()
    ]
    assert scores == [pytest.approx(0.018, abs=0.001)] * len(EDGE_CASE_ROWS)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.005
    )
