"""Train a toxicity lexicon and scoring model on a bounded sample of labelled documents.

Near-duplicates are dropped from the sample; otherwise every word of a heavily duplicated toxic page
would look toxic. A word or stem is a candidate if it is significantly overrepresented in toxic
documents. Each toxic document votes for its top few candidates, and terms with enough votes form
the lexicon. The sample is also used to identify fuzzy matches that are ordinary words, and to
estimate the weight of unseen misspellings.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import differs_from_previous, parent_indices
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.lexicon import STEM_MARKER, LexiconAutomaton, Match, allowed_edits
from forecourt.llm.sketches import band_buckets, shingle_sets, similarity_sketches
from forecourt.llm.tasks import release_memory, slice_texts_by_size
from forecourt.llm.toxicity import ToxicityModel, split_for_matching, undisguised
from forecourt.operators.dedupe import first_per_key

# LSH parameters: texts that share half of their shingles almost always collide in some band.
_SHINGLE_WORDS, _BANDS, _BAND_SIZE = 5, 24, 3
# Prior weights for matches at edit distance 0, 1 and 2, and the prior's pseudocount in documents.
_PRIOR_WEIGHTS = (1.0, 0.8, 0.6)
_PRIOR_DOCUMENTS = 1.0
# Ignore matches that are more often harmless than toxic.
_MIN_WEIGHT = 0.5
_STEM_LENGTHS = range(3, 11)
# Cap on a word's term frequency within one document.
_MAX_OCCURRENCES_PER_DOCUMENT = 3
# A document only votes for terms with at least this fraction of its top candidate's strength.
_MIN_SHARE_OF_BEST = 0.08
# Strength of the L2 penalty towards the default coefficients, and number of Newton iterations.
_RIDGE, _NEWTON_STEPS = 0.3, 50


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and term selection thresholds.

    The sample is limited to ``sample_documents`` untruncated texts and ``sample_bytes`` per label.
    A term must be ``min_lift`` times as frequent in toxic documents as in clean ones, and rank in
    the top ``nominations`` of ``min_nominators`` toxic documents. ``known_terms`` are always
    selected.
    """

    sample_documents: int = 2500
    sample_bytes: int = 12 << 20
    min_lift: float = 8.0
    nominations: int = 5
    min_nominators: int = 2
    known_terms: tuple[str, ...] = ()
    seed: int = 0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored. An id or text with conflicting labels is treated as
    toxic, and duplicates count once. With no labels, only the known terms match. The result is
    independent of row order.
    """
    sample = _collect_training_sample(docs, labels, config)
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    del sample
    model = fit_toxicity(texts, toxic, config)
    release_memory()
    return model


def fit_toxicity(
    texts: pa.Array,
    labels: np.ndarray,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on an in-memory sample."""
    unique_rows = _drop_near_duplicates(texts, labels)
    texts, labels = texts.take(unique_rows), labels[unique_rows]
    stats = _WordStats(texts, labels)
    release_memory()
    terms = {*config.known_terms, *_select_candidate_terms(stats, config)}
    model = _fit_term_weights(terms, stats)
    features = np.vstack(
        [model.features(texts[rows]) for rows in _get_text_slices(texts)]
    )
    coefficients = _fit_logistic(features, labels, np.array(model.coefficients))
    return replace(model, coefficients=tuple(coefficients.tolist()))


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> pa.Table:
    label = F.col("toxic").cast("int")
    valid_labels = labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy(doc_id()).agg(F.max(label == 1).alias("toxic"))
    sample_order = F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(*sample_order)
        .limit(config.sample_documents)
        for is_toxic in (True, False)
    )
    texts = docs.select(
        doc_id(),
        document_text().alias("text"),
        F.xxhash64(document_text()).alias("lot"),
    )
    sampled = texts.join(F.broadcast(toxic.union(clean)), "doc_id")
    text_bytes = F.octet_length("text")
    deduped_by_id = first_per_key(
        sampled.filter(text_bytes <= config.sample_bytes), ["doc_id"], ["lot"]
    )
    deduped = first_per_key(deduped_by_id, ["lot"], [F.desc("toxic")])
    running_bytes = F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy("lot"))
    capped = deduped.withColumn("so_far", running_bytes).filter(
        F.col("so_far") <= config.sample_bytes
    )
    return capped.select("lot", "text", "toxic").toArrow().sort_by("lot")


def _drop_near_duplicates(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of rows that share no LSH bucket with an earlier row of the same label."""
    shingles = (
        shingle_sets(texts[rows], _SHINGLE_WORDS) for rows in _get_text_slices(texts)
    )
    sketches = np.vstack(
        [similarity_sketches(*batch, _BANDS * _BAND_SIZE) for batch in shingles]
    )
    buckets = band_buckets(sketches, _BANDS) ^ labels[:, None]
    _, first_indices = np.unique(buckets, return_index=True)
    return np.flatnonzero(np.bincount(first_indices // _BANDS) == _BANDS)


def _get_text_slices(texts: pa.Array) -> list[slice]:
    return list(slice_texts_by_size(texts)) or [slice(0, 0)]


def _count_term_frequencies(
    texts: pa.Array, rows: slice
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the word, row index and capped count for each distinct (row, word) pair."""
    words = split_for_matching(texts[rows])
    vocab, word_ids = words.numbered()
    pairs, counts = np.unique(
        parent_indices(words.bounds) * len(vocab) + word_ids, return_counts=True
    )
    doc_indices, pair_word_ids = (
        part.astype(np.int32) for part in np.divmod(pairs, max(len(vocab), 1))
    )
    capped_counts = np.minimum(counts, _MAX_OCCURRENCES_PER_DOCUMENT).astype(np.int8)
    return (
        pa.DictionaryArray.from_arrays(pair_word_ids, vocab),
        doc_indices + rows.start,
        capped_counts,
    )


class _WordStats:
    """Word counts by label, and the (document, word) pairs of the sample's toxic documents."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        word_chunks, doc_indices, counts = zip(
            *(_count_term_frequencies(texts, rows) for rows in _get_text_slices(texts))
        )
        raw_words = pa.chunked_array(word_chunks).combine_chunks()
        raw_vocab = raw_words.dictionary.to_numpy(zero_copy_only=False)
        normalized = pa.array(
            map(undisguised, raw_vocab), pa.string()
        ).dictionary_encode()
        self.words = normalized.dictionary
        vocab_size = len(normalized.dictionary)
        word_ids = normalized.indices.take(raw_words.indices).to_numpy()
        doc_indices = np.concatenate(doc_indices)
        counts = np.concatenate(counts)
        is_toxic = labels[doc_indices]
        self.toxic_documents = doc_indices[is_toxic]
        self.toxic_words = word_ids[is_toxic]
        self.in_toxic = np.bincount(word_ids, counts * is_toxic, vocab_size)
        self.in_clean = np.bincount(word_ids, counts * ~is_toxic, vocab_size)
        #: Baseline ratio of a word's occurrences in toxic documents to those in clean documents.
        self.odds = (self.in_toxic.sum() + 1) / (self.in_clean.sum() + 1)

    def strength(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray, min_lift: float
    ) -> np.ndarray:
        """Return the log-likelihood ratio against the baseline, or 0 where the lift is too low."""
        totals = np.maximum(toxic_counts + clean_counts, 1)
        base_rate = self.odds / (1 + self.odds)
        log_ratio = sum(
            count * np.log(np.maximum(count, 1) / (totals * expected))
            for count, expected in (
                (toxic_counts, base_rate),
                (clean_counts, 1 - base_rate),
            )
        )
        return np.where(
            toxic_counts > min_lift * self.odds * clean_counts, log_ratio, 0.0
        )


def _select_candidate_terms(
    stats: _WordStats, config: ToxicityTrainingConfig
) -> list[str]:
    """Return the words and stems that are top candidates in enough toxic documents."""
    strength = stats.strength(stats.in_toxic, stats.in_clean, config.min_lift)
    stem_lengths = np.zeros(len(strength), int)
    for length in reversed(_STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(stats.words, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        stem_counts = (
            np.bincount(stem_ids, count) for count in (stats.in_toxic, stats.in_clean)
        )
        stem_strength = stats.strength(*stem_counts, config.min_lift)[stem_ids]
        # A shorter stem matches more words, so require a margin beyond a few chance matches.
        is_better = stem_strength > 1.1 * strength
        strength[is_better], stem_lengths[is_better] = stem_strength[is_better], length

    # The cutoff is roughly the highest strength expected by chance in a vocabulary of this size.
    is_candidate = strength > np.log1p(len(strength))
    is_candidate &= pc.match_substring_regex(stats.words, r"\pL").to_numpy(
        zero_copy_only=False
    )
    candidate_mask = is_candidate[stats.toxic_words]
    doc_indices = stats.toxic_documents[candidate_mask]
    word_ids = stats.toxic_words[candidate_mask]
    vocab = stats.words.to_pylist()
    votes = Counter[str]()
    for start, stop in pairwise(
        [*np.flatnonzero(differs_from_previous(doc_indices)), len(word_ids)]
    ):
        ranked_ids = sorted(
            word_ids[start:stop], key=lambda word_id: -strength[word_id]
        )
        min_strength = _MIN_SHARE_OF_BEST * strength[ranked_ids[0]]
        candidates = (
            (vocab[i], stem_lengths[i])
            for i in ranked_ids
            if strength[i] >= min_strength
        )
        terms = dict.fromkeys(
            word[:length] + STEM_MARKER if length else word
            for word, length in candidates
        )
        votes.update(islice(terms, config.nominations))
    return [term for term, count in votes.items() if count >= config.min_nominators]


def _fit_term_weights(terms: Iterable[str], stats: _WordStats) -> ToxicityModel:
    """Fit a weight for each term and edit distance from the per-label counts of matching words.

    Words that are about as frequent in clean documents as in toxic ones are allowlisted. Those with
    a single clean occurrence would be missed without that document, so they serve as a
    leave-one-out estimate for unseen words.
    """
    automaton = LexiconAutomaton(terms)
    allowlist = set()
    toxic_totals = defaultdict(int)
    clean_totals = defaultdict(int)
    counts = stats.in_toxic.tolist(), stats.in_clean.tolist()
    for word, toxic_count, clean_count in zip(stats.words.to_pylist(), *counts):
        if (match := automaton.match(word)) is None:
            continue
        if (
            clean_count > (0 if match.edits else 1)
            and toxic_count <= 3 * stats.odds * clean_count
        ):
            allowlist.add(word)
            clean_totals[match] += clean_count == 1
        else:
            toxic_totals[match] += toxic_count
            clean_totals[match] += clean_count

    def estimate_weight(match: Match) -> float:
        excess = max(0.0, toxic_totals[match] - stats.odds * clean_totals[match])
        total = toxic_totals[match] + max(1.0, stats.odds) * clean_totals[match]
        return (excess + _PRIOR_DOCUMENTS * _PRIOR_WEIGHTS[match.edits]) / (
            total + _PRIOR_DOCUMENTS
        )

    matches = (
        Match(edits, term) for term in terms for edits in range(allowed_edits(term) + 1)
    )
    weights = {
        match: float(weight)
        for match in matches
        if (weight := estimate_weight(match)) > _MIN_WEIGHT
    }
    return ToxicityModel(weights, frozenset(allowlist))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty towards the prior, using damped Newton steps."""
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (probs - labels) + _RIDGE * (coefficients - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
