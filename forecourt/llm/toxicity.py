"""Context-aware toxicity scoring based on fuzzy lexicon matching.

Each word is matched against the lexicon by :mod:`forecourt.llm.lexicon`. Hits are then weighted by
their context window: down if the term is quoted or mentioned, up if it is directed at someone. A
text's score is a logistic function of its peak passage density and its overall density. Scoring
takes a single pass with no shuffle; :mod:`forecourt.llm.toxicity_training` learns the lexicon and
the coefficients from labelled data.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.llm.arrays import sizes_to_offsets
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.lexicon import LexiconAutomaton, Match
from forecourt.llm.tasks import SLICE_BYTES, make_text_udf
from forecourt.llm.words import WordCache, WordSplitter, Words

#: Texts scoring at or above this value are considered toxic.
THRESHOLD = 0.7

#: Context window size, in words on each side of a hit.
CONTEXT_WORDS = 4
#: Maximum number of words between two quotation marks to count as a quotation.
QUOTATION_WORDS = 60
#: Sliding window size, in words, used to find the peak density.
PASSAGE_WORDS = 150
QUOTED_FACTOR = 0.2
MENTIONED_FACTOR = 0.4
ADDRESSED_FACTOR = 2.0

# Cues for reported speech or the mention of a term, in English, German, French and Spanish.
MENTION_CUES = (
    """said says wrote writes called calling quoted quote reported word words term slur
    sagte schrieb nannte zitat wort begriff disait écrit appelé citation terme
    dijo escribió llamó palabra término""".split()
)
# Cues for direct address, in the same languages.
ADDRESS_CUES = "you your yourself bist dich dein deine toi vous eres usted".split()

# Maps leetspeak characters to the letters they resemble.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_QUOTE = '"'
_WORD_SPLITTER = WordSplitter(
    "".join(c for c in map(chr, range(128)) if not c.isalnum() and c not in '@$*"')
)


def split_for_matching(texts: pa.Array) -> Words:
    """Tokenize into lowercase words and quotation marks, keeping ``@``, ``$`` and ``*`` in words."""
    padded = pc.replace_substring_regex(pc.utf8_lower(texts), '["“”„«»]', f" {_QUOTE} ")
    cleaned = pc.replace_substring_regex(padded, r"[^\x00-\x7F\pL\pM\pN\p{Cf}]", " ")
    return _WORD_SPLITTER.split(cleaned, lower=False)


def undisguised(word: str) -> str:
    """Decode leetspeak, except in numbers, and collapse runs of 3+ identical characters to one."""
    if not word.isalpha() and any(map(str.isalpha, word)):
        word = word.strip("*").translate(_LEETSPEAK_TABLE)
    return _REPEATED_CHAR_PATTERN.sub(r"\1", word)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon match weights and logistic regression coefficients for toxicity scoring.

    ``innocent`` is an allowlist of words that never count as hits, however similar to a term they
    are. ``coefficients`` correspond to the columns of :meth:`features`.
    """

    weights: Mapping[Match, float]
    innocent: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-4.0, 3.0, 2.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.features(texts) * self.coefficients).sum(axis=1)))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: intercept, log peak density and log overall density."""
        words = split_for_matching(texts)
        vocab, word_ids = words.numbered()
        weights = self._weigh(vocab).to_numpy()
        hits = np.flatnonzero((weights > 0)[word_ids])
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        starts = words.bounds[rows]
        ends = words.bounds[rows + 1]

        def find_positions(targets: list[str]) -> np.ndarray:
            is_target = pc.is_in(vocab, pa.array(targets, vocab.type))
            return np.flatnonzero(is_target.to_numpy(zero_copy_only=False)[word_ids])

        quoted = _is_quoted(hits, starts, ends, find_positions([_QUOTE]))
        mentioned = _has_nearby_cue(hits, starts, ends, find_positions(MENTION_CUES))
        addressed = _has_nearby_cue(hits, starts, ends, find_positions(ADDRESS_CUES))
        factor = np.select([quoted, addressed], [QUOTED_FACTOR, ADDRESSED_FACTOR], 1.0)
        factor *= np.where(mentioned, MENTIONED_FACTOR, 1.0)
        # Use integer thousandths so that preceding texts cannot affect a text's sums via rounding.
        prefix_sums = sizes_to_offsets(
            np.rint(1000 * weights[word_ids[hits]] * factor).astype(np.int64)
        )

        passage_ends = np.searchsorted(hits, np.minimum(hits + PASSAGE_WORDS, ends))
        peak = np.zeros(len(texts))
        np.maximum.at(peak, rows, (prefix_sums[passage_ends] - prefix_sums[:-1]) / 1000)
        total = np.diff(prefix_sums[np.searchsorted(hits, words.bounds)]) / 1000
        per_hundred_words = 100 * total / (words.counts() + 20)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(peak), np.log1p(per_hundred_words)]
        )

    @cached_property
    def _weigh(self) -> WordCache:
        automaton = LexiconAutomaton({match.term for match in self.weights})

        def get_weight(word: str) -> float:
            return (
                0.0
                if word in self.innocent
                else self.weights.get(automaton.match(word), 0.0)
            )

        return WordCache(
            lambda words: pa.array(
                map(get_weight, map(undisguised, words)), pa.float64()
            )
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

    Null and empty texts score the same as texts with no hits. Long texts are not truncated, and
    duplicate rows and null ids are scored as usual. Empty input yields no rows. Other columns are
    ignored regardless of their names.
    """
    return docs.select(
        doc_id(), _build_score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above the threshold, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    # Broadcast a copy to exclude the word cache, which is not serializable.
    broadcast_model = spark.sparkContext.broadcast(replace(model))
    score_udf = make_text_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
        4 * SLICE_BYTES,
    )
    return score_udf(document_text())


def _has_nearby_cue(
    hits: np.ndarray, starts: np.ndarray, ends: np.ndarray, cues: np.ndarray
) -> np.ndarray:
    """Return whether each hit has a cue in its context window, clipped to its text's boundaries."""
    first_cue = np.searchsorted(cues, np.maximum(hits - CONTEXT_WORDS, starts))
    return np.searchsorted(cues, np.minimum(hits + CONTEXT_WORDS + 1, ends)) > first_cue


def _is_quoted(
    hits: np.ndarray, starts: np.ndarray, ends: np.ndarray, quotes: np.ndarray
) -> np.ndarray:
    """Return whether each hit is in a quotation that closes within its text and the length limit."""
    next_quote = np.searchsorted(quotes, hits)
    is_open = (next_quote - np.searchsorted(quotes, starts)) % 2 == 1
    quotes = np.append(quotes, ends.max(initial=0))
    closing = quotes[next_quote]
    opening = quotes[next_quote - 1]
    return is_open & (closing < ends) & (closing - opening <= QUOTATION_WORDS + 1)
