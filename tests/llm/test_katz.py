from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random
from zlib import crc32

import pytest

from forecourt.llm.inputs import read_documents
from forecourt.llm.katz import (
    RESERVED_MASS,
    COUNT_SCALE,
    KatzModel,
    good_turing_discounts,
    score_documents,
    train_katz,
)
from forecourt.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_ROWS, corpus_frame, lower, split_on_whitespace

BEGIN, END = " begin", " end"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return BEGIN, *split_on_whitespace(lower(text)), END


class ReferenceKatzModel:
    """Dictionary-based reference implementation of recursive Katz backoff."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for end in range(1, len(tokens)):
                for start in range(max(0, end - order + 1), end + 1):
                    self.after[tokens[start:end]][tokens[end]] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = {
            n: good_turing_discounts(counts_of_counts[n]) / COUNT_SCALE
            for n in range(order)
        }
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.weight = cache(self.weight)

    def probability(self, context: tuple, word: str) -> float:
        if count := self.after[context][word]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context: tuple) -> float:
        seen = self.after[context]
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen) if context else 0
        )
        return (1 - sum(self.probability(context, word) for word in seen)) / (
            1 - lower_order_mass
        )

    def row(self, text: str | None) -> tuple:
        tokens, counts = tokens_of(text), self.after[()]
        smoothed_total = self.totals[()] + len(counts) + 1
        score = sum(
            log10(
                self.probability(
                    tokens[max(0, end - self.order + 1) : end], tokens[end]
                )
            )
            for end in range(1, len(tokens))
        )
        add_one_score = sum(
            log10((counts[token] + 1) / smoothed_total) for token in tokens[1:]
        )
        return (
            len(tokens) - 1,
            sum(token in counts for token in tokens[1:]),
            add_one_score,
            score,
        )


def zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = Random(seed)
    words = (f"W{int(rng.paretovariate(0.5))}" for _ in iter(int, 1))
    return [
        " ".join(next(words) for _ in range(rng.randrange(40))) for _ in range(n_texts)
    ]


def test_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 10_000, 2: 2500, 3: 1100, 4: 620, 5: 400, 6: 280}
    discounts = good_turing_discounts(counts_of_counts)
    discounted_mass = (
        sum(counts_of_counts[r] * discounts[r] for r in range(1, 6)) / COUNT_SCALE
    )
    assert discounted_mass == pytest.approx(10_000, 1e-4)
    assert good_turing_discounts({2: 50, 4: 9}).tolist() == [0] + [RESERVED_MASS] * 6


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = [*enumerate(zipf_texts(1, 200)), *EDGE_CASE_ROWS]
    rows = [*train_rows[::7], *enumerate(zipf_texts(2, 30), 1000), *EDGE_CASE_ROWS]
    train_katz(corpus_frame(spark, train_rows), f"{tmp_path}/model", order)
    partitions = {path.name for path in tmp_path.glob("model/*")}
    assert partitions == {f"order={n + 1}" for n in range(order)}

    model = KatzModel.load(spark, f"{tmp_path}/model")
    actual = score_documents(corpus_frame(spark, rows, 2), model).collect()
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in rows]
    actual, expected = (
        sorted(scores, key=lambda row: repr(row[:3])) for scores in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(zipf_texts(3, 100) + ["always the same"] * 9, 3)
    vocabulary = [*reference.after[()], "unknown"]
    for context in [*list(reference.after)[:40], ("always", "the"), ("never", "seen")]:
        total = sum(reference.probability(context, word) for word in vocabulary)
        assert total == pytest.approx(1, 1e-9)


def test_empty_tables(spark, tmp_path):
    model = train_katz(corpus_frame(spark, []), f"{tmp_path}/model")
    assert score_documents(corpus_frame(spark, [(1, "a b")]), model, 1).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_documents(corpus_frame(spark, []), model, 1).isEmpty()


def test_sample_corpus_scoring_excludes_held_out_fold_from_training(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKatzModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 2
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.totals[()],
        )
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)
