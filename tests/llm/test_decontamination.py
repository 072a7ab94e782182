from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import (
    contamination_report,
    find_matches,
    longest_matches,
    remove_contaminated,
)
from forecourt.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    alphanumeric_words,
    sorted_rows,
    benchmark_frame,
    corpus_frame,
    random_text,
)

TOKENS = st.lists(st.sampled_from([0, 1, 2, 10**6]), max_size=60)


@settings(max_examples=300)
@given(TOKENS, TOKENS)
def test_suffix_array_sorts_suffixes_and_finds_all_occurrences(tokens, query):
    tokens = [*tokens, *tokens, 7]
    index = SuffixArray(np.array(tokens))
    assert index.order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    starts = np.arange(len(query))
    lengths = np.minimum(starts % 4 + 1, len(query) - starts)
    for start, n, low, high in zip(
        starts, lengths, *index.find(np.array(query), starts, lengths)
    ):
        positions = [
            i
            for i in range(len(tokens))
            if tokens[i : i + n] == query[start : start + n]
        ]
        assert sorted(index.order[low:high]) == positions


def expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        n = min(10, len(item))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if item}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 900], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_ngram_search(spark, block_bytes):
    rng = Random(1)
    rows = EDGE_CASE_ROWS + [(n, random_text(rng, n, vocabulary=2)) for n in range(80)]
    rows += [(80, "T0 " * 2000), (81, "across two"), (82, "documents only")]
    items = [(n, random_text(rng, 8 + n, vocabulary=2)) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "t0 " * 15),
        (23, LONG_TEXT[-400:]),
        (None, "has no id"),
    ]
    items += [
        (24, "Row, TWICE"),
        (24, "Row, TWICE"),
        (24, "école"),
        (25, "two documents"),
    ]
    docs_df = corpus_frame(spark, rows)
    matches_df = find_matches(
        docs_df, benchmark_frame(spark, items), block_bytes=block_bytes
    )

    expected = [(doc_id, *expected_contamination(text, items)) for doc_id, text in rows]
    assert sorted_rows(
        contamination_report(docs_df, matches_df).drop("longest_match")
    ) == sorted_rows(expected)
    clean_df = remove_contaminated(docs_df, matches_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected_clean = [
        row for row, (_, _, n_matched, _) in zip(rows, expected) if not n_matched
    ]
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(expected_clean)


def test_finds_longest_match_across_shards(spark):
    rng = Random(2)
    item = random_text(rng, 40).split()
    excerpts = {1: item[:12], 2: item[5:30], 3: item[5:30], 4: item[31:]}
    rows = [
        (n, f"{random_text(rng, n)} {' '.join(words)} end")
        for n, words in excerpts.items()
    ]
    matches_df = find_matches(
        corpus_frame(spark, rows, 4), benchmark_frame(spark, [(7, " ".join(item))])
    )
    longest_df = longest_matches(matches_df).select(
        "key.doc_id", *matches_df.columns[1:]
    )
    assert sorted_rows(longest_df) == [(2, 2, "7", 5, 25)]
    assert matches_df.count() == 3


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables_match_nothing(spark, rows, items):
    docs_df = corpus_frame(spark, rows)
    matches_df = find_matches(docs_df, benchmark_frame(spark, items))
    assert remove_contaminated(docs_df, matches_df).count() == len(rows)
