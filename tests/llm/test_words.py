import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm.documents import in_fold, document_text
from forecourt.llm.packing import pack, unpack
from forecourt.llm.words import (
    ALPHANUMERIC_SPLITTER,
    WHITESPACE_SPLITTER,
    WordCache,
    fingerprints,
    lower_ascii,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    corpus_frame,
    lower,
    split_on_whitespace,
)


@settings(max_examples=200)
@given(st.lists(st.none() | st.text() | st.text("aZ é.\n\x00"), max_size=6))
def test_arrow_batch_splitting_matches_reference(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    references = {
        WHITESPACE_SPLITTER: lambda text: split_on_whitespace(lower(text)),
        ALPHANUMERIC_SPLITTER: alphanumeric_words,
    }
    for splitter, reference_split in references.items():
        words = splitter.split(batch)
        assert words.values.to_pylist() == [
            word for text in texts for word in reference_split(text)
        ]
        assert words.counts().tolist() == [len(reference_split(text)) for text in texts]


def test_spark_column_splitting_matches_reference(spark):
    text = lower_ascii(document_text())
    columns = (
        "text",
        WHITESPACE_SPLITTER.extract(text),
        ALPHANUMERIC_SPLITTER.extract(text),
    )
    for text, whitespace_tokens, alphanumeric_tokens in (
        corpus_frame(spark, EDGE_CASE_ROWS).select(*columns).collect()
    ):
        assert (whitespace_tokens, alphanumeric_tokens) == (
            split_on_whitespace(lower(text)),
            alphanumeric_words(text),
        )


def test_invalid_utf8_is_replaced_and_null_ids_are_in_no_fold(spark):
    # The bytes are corrupted on purpose.
    df = spark.sql(
        "SELECT CAST(NULL AS BIGINT) AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    assert df.select(document_text(), in_fold(1, 0), F.lit(0)).first() == (
        "a�b",
        False,
        0,
    )


def test_fingerprints_depend_on_every_byte():
    words = [
        "a" * n + suffix
        for n in range(40)
        for suffix in ("b", "\x00", "\x00\x00", "b" + "a" * 20)
    ]
    hashes = fingerprints(pa.array(words + words[::-1])).tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == hashes[::-1]


@pytest.mark.parametrize("colliding", [False, True])
def test_word_cache_is_correct_when_full_or_fingerprints_collide(
    monkeypatch, colliding
):
    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words)
        return pa.array(map(len, uncached_words), pa.int64())

    if colliding:
        monkeypatch.setattr(
            "forecourt.llm.words.fingerprints", lambda words: np.zeros(len(words), "u8")
        )
    cache_misses = []
    cache = WordCache(compute_lengths, capacity=60)
    for n in [2, 3, 99] * 2:
        batch = pa.array(["a", "b" * n, "", "a"], pa.large_string())
        assert cache(batch).to_pylist() == [1, n, 0, 1]
    assert colliding or list(map(len, cache_misses)) == [1, 2, 0, 3, 99, 99]


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.just(0)), max_size=4))
def test_packed_columns_round_trip(columns):
    packed = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(packed)] == columns
