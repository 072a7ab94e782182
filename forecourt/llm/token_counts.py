"""Count SentencePiece BPE tokens without materializing them.

A text starts as one symbol per character. A heap yields the lowest-ranked adjacent pair, which is
merged in a linked list. The token count is the number of initial symbols minus the number of
merges. No piece spans a word and the following space, so each distinct word is merged only once.
The job runs in a single pass without a shuffle.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.llm.arrays import segment_sums
from forecourt.llm.documents import doc_id, document_text
from forecourt.llm.tasks import SLICE_BYTES, make_text_udf
from forecourt.llm.words import WordCache, Words, to_strings, utf8_bytes

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# Text that any non-identity normalizer would change.
_NORMALIZER_PROBE = " A  ﬁ é\t\n "


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges applied to the text, lowest rank first and leftmost on ties."""
    n, get_rank = len(text), ranks.get
    heap = [
        (rank, i, i + 2) for i in range(n - 1) if (rank := get_rank(text[i : i + 2]))
    ]
    heapify(heap)
    # Symbols are identified by start offset. A symbol removed by a merge points past the end.
    tombstone = n + 1
    next_pos = [*range(1, n + 2), tombstone]
    prev_pos = [*range(-1, n)]
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, tombstone, left
        if left and (rank := get_rank(text[prev_pos[left] : end])):
            heappush(heap, (rank, prev_pos[left], end))
        if end < n and (rank := get_rank(text[left : next_pos[end]])):
            heappush(heap, (rank, left, next_pos[end]))
    return n_merges


class TokenCounter:
    """Counts tokens using ``ranks``, which maps pieces with plain spaces to 1-based merge ranks."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = dict(ranks)
        self._alphabet = frozenset(piece for piece in ranks if len(piece) == 1)
        for piece in ranks.keys() - self._alphabet:
            if (
                " " in piece.lstrip(" ")
                or "\n" in piece
                or not self._alphabet.issuperset(piece)
            ):
                raise ValueError(
                    f"The piece {piece!r} spans words or has an unknown character"
                )
        self._memo = WordCache(self._count_words)

    @classmethod
    def from_model_file(cls, path: str) -> Self:
        """Load a BPE model that has byte fallback, a leading space and no normalization."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        expected = f" {_NORMALIZER_PROBE}".replace(" ", _SPACE_MARK)
        if model.normalize(_NORMALIZER_PROBE) != expected or not any(
            map(model.is_byte, ids)
        ):
            raise ValueError(f"{path} normalizes its input or has no byte fallback")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()})[::-1], 1)
        }
        return cls({piece: ranks[score] for piece, score in scores.items()})

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = _pretokenize(texts)
        unique_words, indices = words.numbered()
        return segment_sums(self._memo(unique_words).to_numpy()[indices], words.bounds)

    def _count_words(self, words: list[str]) -> pa.Array:
        counts = [
            self._count_symbols(word) - count_merges(word, self._ranks)
            for word in words
        ]
        return pa.array(counts, pa.int64())

    def _count_symbols(self, word: str) -> int:
        """Count initial symbols. Unknown characters fall back to one unmergeable symbol per byte."""
        if self._alphabet.issuperset(word):
            return len(word)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in word)


def _pretokenize(texts: pa.Array) -> Words:
    """Prepend a space to non-empty texts, then split before runs of spaces and around newlines."""
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, text_offsets = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        to_strings(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the SentencePiece token count ``n_tokens`` for every row.

    BOS and EOS tokens are not counted, and their literal forms are treated as ordinary text. Null
    or empty texts have 0 bytes and 0 tokens, long texts are never truncated, and rows with null or
    duplicate ids are counted like any other. Only the driver reads ``model_file``. Empty input
    yields no rows, and other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter.from_model_file(model_file))
    token_count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(counter.value.count(texts)),
        "bigint",
        8 * SLICE_BYTES,
    )
    return docs.select(
        doc_id(),
        F.octet_length(document_text()).cast("bigint").alias("n_bytes"),
        token_count_udf(document_text()).alias("n_tokens"),
    )
