from itertools import combinations
from random import Random

import numpy as np
import pytest

from forecourt.llm.arrays import sizes_to_offsets
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from forecourt.llm.sketches import band_buckets, similarity_sketches
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_rows,
    corpus_frame,
    lower,
    random_text,
    split_on_whitespace,
)
from tests.operators.brute_force import connected_components


def shingles(text: str | None) -> set[tuple]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, its shingle count and the canonical row of its duplicate group."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    roots = connected_components(range(len(rows)), edges)
    return [
        (row[0], len(shingle_sets[i]), rows[roots[i]]) for i, row in enumerate(rows)
    ]


def adversarial_corpus() -> list[tuple]:
    rng = Random(1)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = random_text(rng, 1)
        return " ".join(words)

    edit_chain = [random_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    base_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 60)
    boundary_words = random_text(rng, 74).split()
    texts = [
        *edit_chain,
        # Variants of a text absent from the corpus; most pairs are just below the threshold.
        *(replace_random_words(base_text, 3) for _ in range(150)),
        *(
            f"{shared_prefix} {random_text(rng, rng.randrange(5, 60))}"
            for _ in range(150)
        ),
        *[
            edit_chain[0].upper(),
            "Few words",
            "few  WORDS",
            "few words more",
            LONG_TEXT + " more",
        ]
        * 20,
        # The first two are exactly at the Jaccard threshold; the third is below it with both.
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[:58]),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, edit_chain[3])]


@pytest.mark.parametrize(
    "tile_shingles", [250_000, 9000], ids=["one tile", "many tiles"]
)
def test_groups_match_brute_force_comparison(spark, tile_shingles):
    rows = adversarial_corpus()
    docs_df = corpus_frame(spark, rows)
    expected = brute_force_duplicate_groups(rows)
    groups_df = group_near_duplicates(
        docs_df, SimilarityConfig(tile_shingles=tile_shingles)
    )
    actual_df = groups_df.select("key.doc_id", "n_shingles", "keeper.doc_id")
    assert sorted_rows(actual_df) == sorted_rows(
        (doc_id, size, canonical[0]) for doc_id, size, canonical in expected
    )

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = {canonical for _, size, canonical in expected if size}
    blank_rows = [canonical for _, size, canonical in expected if not size]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        [*canonical_rows, *blank_rows]
    )


def test_empty_table(spark):
    docs_df = corpus_frame(spark, [])
    assert drop_near_duplicates(docs_df, group_near_duplicates(docs_df)).isEmpty()


@pytest.mark.parametrize("union", [8, 80, 4000])
def test_sketches_estimate_jaccard_and_lsh_finds_pairs_at_threshold(union):
    rng = np.random.default_rng(union)
    sketch_size = 240
    n_exclusive = union // 8
    elements = rng.integers(0, 2**64, (300, union), np.uint64)
    offsets = sizes_to_offsets([union - n_exclusive] * 300)
    sets = elements[:, n_exclusive:].ravel(), elements[:, :-n_exclusive].ravel()
    left, right = (similarity_sketches(values, offsets, sketch_size) for values in sets)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.1 * (0.75 * 0.25 / sketch_size) ** 0.5
    assert (band_buckets(left, 48) == band_buckets(right, 48)).any(axis=1).all()


def test_singleton_set_fills_sketch_regardless_of_batch():
    elements = np.arange(1, 2002, dtype=np.uint64)
    singleton_sketch = similarity_sketches(elements[:1], sizes_to_offsets([1]), 240)[0]
    assert len(set(singleton_sketch.tolist())) == 240
    assert (
        similarity_sketches(elements, sizes_to_offsets([1, 0, 2000]), 240)[0]
        == singleton_sketch
    ).all()
