"""Rule-based quality filtering for documents and their source hosts.

A host whose pages mostly fail the rules is a low-quality source, even if some pages pass. Each
host's failure rate is shrunk towards a beta prior fitted to all hosts, so that a few bad pages do
not get a small host blocked. Only built-in Spark functions are used, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName, as_column
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.words import WHITESPACE_SPLITTER
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# The prior has a weight of at least two documents, matching a uniform Beta(1, 1) prior.
_MIN_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum allowed host failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on :func:`compute_text_signals` output."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        duplicate_threshold = self.max_duplicate_line_percent * F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines") > duplicate_threshold,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_host(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_text_signals(
    docs: DataFrame, host_col: ColumnOrName = "source"
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts used by the quality rules for every row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the
    non-blank lines, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated word trigram.
    """
    texts_df = docs.select(
        doc_id(), as_column(host_col).alias("host"), document_text().alias("text")
    )
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = texts_df.withColumns(
        {
            "words": WHITESPACE_SPLITTER.extract(text),
            "lines": F.filter(
                F.split(text, "\n"),
                lambda line: line.rlike(WHITESPACE_SPLITTER.pattern),
            ),
        }
    ).withColumn("windows", _sorted_windows(words))
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    signal_cols = (count.cast("bigint").alias(name) for name, count in signals.items())
    return tokenized_df.select("doc_id", "host", *signal_cols)


def _sorted_windows(words: Column) -> Column:
    """Build word n-grams with their ``start`` offsets, sorted so that duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    shifted = [
        F.slice(words, i + 1, n_windows).alias(f"word{i}") for i in range(_WINDOW_WORDS)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _count_repeated_words(windows: Column) -> Column:
    def has_same_words(left: Column, right: Column) -> Column:
        is_equal = left["word0"].eqNullSafe(right["word0"])
        for i in range(1, _WINDOW_WORDS):
            is_equal = left[f"word{i}"].eqNullSafe(right[f"word{i}"]) & is_equal
        return is_equal

    repeated_windows = F.filter(
        windows,
        lambda w, i: has_same_words(w, F.get(windows, i - 1))
        | has_same_words(w, F.get(windows, i + 1)),
    )
    word_positions = F.transform(
        repeated_windows, lambda w: F.sequence(w.start, w.start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return (mean, strength).

    ``host_stats`` must have ``host_documents`` and ``host_failures``. The strength, measured in
    documents, is estimated from the overdispersion of the rates. Without overdispersion, the prior
    has the same weight as the whole corpus.
    """
    n = F.col("host_documents").cast("double")
    failures = F.col("host_failures").cast("double")
    moments = (
        F.count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(failures),
        F.sum(failures * failures / n),
    )
    n_hosts, n_docs, sum_sq_docs, n_failures, weighted_sum_sq_rates = host_stats.agg(
        *moments
    ).first()
    if not n_hosts:
        return 0.0, _MIN_PRIOR_STRENGTH
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - n_failures * mean - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    is_overdispersed = n_hosts > 1 and overdispersion > 0 and max_overdispersion > 0
    strength = (
        min(max_overdispersion / overdispersion - 1, n_docs)
        if is_overdispersed
        else n_docs
    )
    return mean, max(strength, _MIN_PRIOR_STRENGTH)


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``failed_rules`` into one row per ``host``.

    The result has ``host_documents``, ``host_failures``, a failure count named after each rule,
    the smoothed ``host_failure_rate`` and ``host_blocked``.
    """
    failed_rules = F.col("failed_rules")
    host_stats_df = materialize(
        rule_results.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            F.count_if(F.size(failed_rules) > 0).alias("host_failures"),
            *(
                F.count_if(F.array_contains(failed_rules, rule)).alias(rule)
                for rule in rules.failures()
            ),
        )
    )
    mean, strength = fit_beta_prior(host_stats_df)
    posterior_mean = (F.col("host_failures") + mean * strength) / (
        F.col("host_documents") + strength
    )
    # Round because the prior's last digits depend on the floating-point summation order.
    rate = F.round(posterior_mean, 9)
    return host_stats_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return :func:`compute_text_signals` output with ``failed_rules``, host status and ``kept``.

    ``kept`` is true if the document passes every rule and its host is not blocked. Null text is
    treated as empty and fails ``too_short``; long texts are not truncated. Rows with a null host
    are grouped as one host. Duplicate rows and null ids are evaluated and counted like any other
    row. Values exactly at a threshold pass. Empty input returns no rows, and extra columns are
    ignored, regardless of name.
    """
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.failures().items())
    )
    signals_df = compute_text_signals(docs, host_col)
    rule_results_df = materialize(
        signals_df.withColumn("failed_rules", F.array_compact(failed_rules))
    )
    host_status_df = evaluate_hosts(rule_results_df, rules).select(
        "host", "host_documents", "host_failure_rate", "host_blocked"
    )
    indexed_df = rule_results_df.withColumn("number", F.monotonically_increasing_id())
    joined_df = salted_join(
        indexed_df, host_status_df, "host", spread_by="number", size="host_documents"
    )
    should_keep = (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    return joined_df.drop("number").withColumn("kept", should_keep)
