from random import Random

import pytest

from forecourt.llm import licenses
from forecourt.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from forecourt.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    sorted_rows,
    corpus_frame,
    random_text,
)


def expected_license_matches(text: str | None) -> tuple:
    words = alphanumeric_words(text)
    matches = [
        (start, template.label)
        for template in LICENSE_NAMES
        for phrase in [alphanumeric_words(template.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_occurrence_of_license_names(spark, tmp_path):
    rng = Random(1)
    fragments = (
        "GNU general public|gnu general|Apache|License|CC|by|MIT|license_|İ|x".split(
            "|"
        )
    )
    texts = [
        rng.choice(" -\n").join(rng.choices(fragments, k=n % 40)) for n in range(200)
    ]
    rows = (
        EDGE_CASE_ROWS
        + 2 * [(None, "CC BY")]
        + list(enumerate([*texts, "cc by " * 3000]))
    )
    corpus_frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = license_scan(spark, str(tmp_path)).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        (n, *expected_license_matches(text)) for n, text in rows
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in actual
    )


def test_edited_notices_match_across_adjacent_diagonals(spark):
    rng, rows = Random(2), []
    for template_index, notice in enumerate(LICENSE_NOTICES):
        words = alphanumeric_words(notice.text)
        edited = words[:5] + ["made", "up", "insertion"] + words[5:-7] + words[-5:]
        rows.append(
            (
                template_index,
                f"{random_text(rng, 30)} {' '.join(edited)} {random_text(rng, 20)}",
            )
        )
    for row in licenses.scan(corpus_frame(spark, rows), LICENSE_NOTICES).collect():
        (span,) = row.spans
        assert span.template == row.doc_id
        assert (span.first_word, span.last_word) == (30, row.n_words - 21)
        assert 0.8 < row.score < 1


def test_reordered_scattered_or_truncated_notices_do_not_match(spark):
    rng = Random(3)
    words = alphanumeric_words(LICENSE_NOTICES[0].text)
    chunks = [" ".join(words[start : start + 6]) for start in range(0, len(words), 6)]
    texts = [
        " ".join(chunks[::-1]),
        f" {random_text(rng, 12)} ".join(chunks),
        " ".join(chunks[:4]),
    ]
    actual_df = licenses.scan(corpus_frame(spark, enumerate(texts))).select(
        "labels", "score"
    )
    assert sorted_rows(actual_df) == [([], 0.0)] * 3


def test_finds_overlapping_exact_matches_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 0)
    templates = [Template("four", "la la la la"), Template("one", "Li")]
    (row,) = licenses.scan(
        corpus_frame(spark, [(1, "la la la la la li la")]), templates
    ).collect()
    assert row.spans == [(0, 3, 0, 1.0), (1, 4, 0, 1.0), (5, 5, 1, 1.0)]


def test_accepts_empty_table_and_rejects_empty_template(spark):
    assert licenses.scan(corpus_frame(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="no words"):
        licenses.scan(corpus_frame(spark, []), [Template("none", "...")])
