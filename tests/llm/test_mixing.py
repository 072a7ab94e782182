from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import mixing
from forecourt.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from forecourt.llm.mixing import MixConfig, apply_mix, plan_mix, assign_cyclic_weights
from forecourt.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    corpus_frame,
    split_on_whitespace,
)

ALLOCATION_INPUTS = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 30)), min_size=1, max_size=9
)
SMALL_RECIPE = MixConfig(block_words=16, shards=4, min_blocks=50)


@settings(max_examples=500)
@given(st.integers(0, 120), ALLOCATION_INPUTS)
def test_sainte_lague_matches_sequential_allocation(total, weights_and_caps):
    weights, caps = zip(*weights_and_caps)
    expected = [0] * len(weights_and_caps)
    for _ in range(total):
        if eligible := [
            i for i in range(len(expected)) if weights[i] and expected[i] < caps[i]
        ]:
            expected[
                max(eligible, key=lambda i: Fraction(weights[i], 2 * expected[i] + 1))
            ] += 1
    assert allocate_sainte_lague(total, weights, caps) == expected


def test_sainte_lague_scales_to_large_totals():
    assert allocate_sainte_lague(6 * 10**15, [3, 1, 2], [10**16] * 3) == [
        3 * 10**15,
        10**15,
        2 * 10**15,
    ]


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(120, [3, 1, 2, 0], [12, 500, 48, 9]) == [
        12,
        60,
        48,
        0,
    ]


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed towards one source, with unique words so repetitions can be counted."""
    rng = Random(1)
    sources = ["a"] * 8 + ["B", "c", "é", None]
    doc_specs = [(n, rng.randrange(1, 300), rng.choice(sources)) for n in range(400)]
    doc_rows = [
        (n, " ".join(f"{n}.{i}" for i in range(size)), source)
        for n, size, source in doc_specs
    ]
    return doc_rows + [(400, "just three words", "tiny"), (401, None, "wordless")]


def test_sources_meet_their_targets_in_every_shard(spark, rows):
    docs_df = corpus_frame(spark, rows)
    weights = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert list(weights) == ["B", "a", "c", "tiny", "wordless", "é", None]
    plan_rows = plan_mix(docs_df, weights, SMALL_RECIPE).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )
    assert (targets["tiny"], targets["wordless"]) == (6, 0)
    assert all(row.taken <= 2 * row.size for row in plan_rows)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan_rows if row.source == source) - target)
            <= 16
        )
    for shard in range(4):
        shard_rows = [
            row for row in plan_rows if (row.source, row.shard) == ("a", shard)
        ]
        n_sampled = sum(row.taken for row in shard_rows)
        n_words = sum(row.size for row in shard_rows)
        assert n_sampled % 16 == 0
        assert abs(n_sampled - targets["a"] * n_words / shard_rows[0].source_size) <= 16


def test_mix_matches_plan_and_uses_all_words_before_repeating(spark, rows):
    docs_df = corpus_frame(spark, rows)
    plan_df = plan_mix(
        docs_df, {"a": 1, "B": 1, "c": 0}, MixConfig(0.3, block_words=16, min_blocks=50)
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    word_counts = defaultdict(Counter)
    words_per_doc = Counter()
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        word_counts[row.source].update(split_on_whitespace(row.text))
        words_per_doc[row.doc_id] += len(split_on_whitespace(row.text))
    plan_rows = plan_df.collect()
    assert words_per_doc == {row.doc_id: row.taken for row in plan_rows if row.taken}
    assert {source: {*counts.values()} for source, counts in word_counts.items()} == {
        "a": {1},
        "B": {1, 2},
    }
    upsampled_shards = {(row.source, row.shard) for row in plan_rows if row.spans[1]}
    upsampled_doc_ids = {
        row.doc_id for row in plan_rows if (row.source, row.shard) in upsampled_shards
    }
    words = {
        word
        for doc_id, text, _ in rows
        if doc_id in upsampled_doc_ids
        for word in text.split()
    }
    assert words and words <= word_counts["B"].keys()


def test_plan_depends_on_seed_not_row_order_or_partitioning(spark, rows):
    def collect_plan(rows, partitions, seed):
        config = MixConfig(0.5, seed=seed)
        return sorted_rows(
            plan_mix(corpus_frame(spark, rows, partitions), {"a": 2, None: 1}, config)
        )

    assert (
        collect_plan(rows, 1, 0)
        == collect_plan(rows[::-1], 5, 0)
        != collect_plan(rows, 1, 1)
    )


def test_edge_case_rows_are_planned_and_fully_sampled_texts_are_unchanged(spark):
    docs_df = corpus_frame(spark, EDGE_CASE_ROWS)
    plan_df = plan_mix(docs_df, {None: 1}, MixConfig(share=2))
    sizes = [
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(plan_df.select("doc_id", "taken")) == sorted_rows(
        (doc_id, 2 * n) for doc_id, n in sizes
    )
    expected = 2 * [row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])]
    assert sorted_rows(
        apply_mix(docs_df, plan_df).select("doc_id", "text")
    ) == sorted_rows(expected)


def test_many_sources_reduce_shard_count_without_dropping_rows(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_CELLS", 15)
    docs_df = corpus_frame(spark, rows)
    plan_rows = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), SMALL_RECIPE
    ).collect()
    assert len(plan_rows) == len(rows) and {row.shard for row in plan_rows} == {0, 1}
    assert sum(row.taken for row in plan_rows) == pytest.approx(
        1.5 * sum(r.size for r in plan_rows), abs=16
    )
    with pytest.raises(ValueError, match="more than 15 sources"):
        plan_mix(docs_df, dict.fromkeys(map(str, range(16)), 1))


def test_empty_table_produces_empty_mix(spark):
    docs_df = corpus_frame(spark, [])
    assert apply_mix(
        docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
    ).isEmpty()


def test_sample_corpus_mix_meets_source_targets(spark, data_root):
    plan_df = source_mix(spark, str(data_root / "sf0.001"))
    for _, target, n_sampled in (
        plan_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert n_sampled == pytest.approx(target, rel=0.005)
