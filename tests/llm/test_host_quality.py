from collections import Counter
from random import Random

import numpy as np
import pytest

from forecourt.llm.host_quality import (
    apply_quality_rules,
    fit_beta_prior,
    extract_host,
    compute_text_signals,
)
from forecourt.llm.inputs import read_documents, read_labels
from forecourt.llm.queries import host_quality
from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    corpus_frame,
    random_text,
    split_on_whitespace,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_signals(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a", "A", "b", "#", "<😀>", " ", " ", " ", "\n", "\r\n"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    signals_df = apply_quality_rules(corpus_frame(spark, rows)).select(
        "doc_id", *SIGNALS
    )
    assert sorted_rows(signals_df) == sorted_rows(
        (doc_id, *expected_signals(text)) for doc_id, text in rows
    )


def test_drops_good_pages_from_low_quality_host_unless_sample_is_small(spark):
    rng = Random(2)
    page_counts = {"spam": (45, 5), "small": (2, 1), None: (1, 9)} | {
        f"h{n}": (2, 18) for n in range(30)
    }
    rows = [
        (0, random_text(rng, length), host)
        for host, (n_bad, n_good) in page_counts.items()
        for length in [49] * n_bad + [50] * n_good
    ]
    result = apply_quality_rules(corpus_frame(spark, rows)).collect()
    kept_by_host = Counter(row.host for row in result if row.kept)
    assert kept_by_host == {
        host: n_good for host, (_, n_good) in page_counts.items() if host != "spam"
    }
    assert len(result) == len(rows)


def test_fit_beta_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 80, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 4000))
    rows = list(zip(doc_counts.tolist(), failure_counts.tolist()))
    mean, strength = fit_beta_prior(
        frame(spark, rows, "host_documents long, host_failures long")
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.12)


@pytest.mark.parametrize(("texts", "rates"), [([], []), ([None, ""], [1.0, 1.0])])
def test_host_failure_rate_for_empty_or_all_failing_input(spark, texts, rates):
    result = apply_quality_rules(corpus_frame(spark, enumerate(texts))).collect()
    assert [row.host_failure_rate for row in result] == rates


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://news.example.org:80/",
        "not a url",
        None,
    ]
    docs_df = corpus_frame(spark, [(n, "", url) for n, url in enumerate(urls)])
    hosts_df = compute_text_signals(docs_df, extract_host("source")).select(
        "doc_id", "host"
    )
    assert sorted_rows(hosts_df) == list(
        enumerate(["example.org", "news.example.org", None, None])
    )


def test_physical_plan_has_no_python_operators(spark, data_root):
    docs_df = read_documents(spark, str(data_root / "sf0.001"))
    for df in compute_text_signals(docs_df), apply_quality_rules(docs_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )


def test_retains_high_quality_documents_in_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        host_quality(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.98
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.4
