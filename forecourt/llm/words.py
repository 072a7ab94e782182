"""Splitting texts into words, alike in column expressions and in Arrow batches."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)

_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case, and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their bounds. A null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_strings(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`utf8_bytes`."""
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


def fingerprints(words: pa.Array) -> np.ndarray:
    """A 64-bit fingerprint of each whole word, which is read eight bytes at a time."""
    data, edges = utf8_bytes(words)
    lengths = np.diff(edges)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_pieces = (lengths + 7) >> 3
    skipped = 8 * concat_ranges(0, n_pieces)
    left = np.repeat(lengths, n_pieces) - skipped
    pieces = eight_from[np.repeat(edges[:-1], n_pieces) + skipped]
    pieces &= _LOW_BYTE_MASKS[np.minimum(left, 8)]
    placed = mix64(mix64(pieces) + left.view(np.uint64) * GOLDEN_GAMMA)
    return segment_sums(placed, sizes_to_offsets(n_pieces))


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and each word's place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class WordSplitter:
    """Words as the longest runs of characters other than some ASCII separators."""

    def __init__(self, separators: str) -> None:
        self._separators = separators.encode("ascii")
        self._inside = bytes(byte not in self._separators for byte in range(256))
        # Java tests listed characters with one lookup, but ranges one after another.
        listed = "".join(f"\\x{byte:02X}" for byte in self._separators)
        self.separator = f"[{listed}]"
        self.pattern = f"[^{listed}]+"

    def extract(self, text: Column) -> Column:
        """The words as an array column."""
        return F.regexp_extract_all(text, F.lit(self.pattern), 0)

    def count(self, text: Column) -> Column:
        """The number of words as a column."""
        return F.regexp_count(text, F.lit(self.pattern)).cast("bigint")

    def split(self, texts: pa.Array, *, lower: bool = True) -> Words:
        """The words of a batch of texts, by default with A to Z in lower case."""
        parts = (pa.scalar(part, texts.type) for part in ("", chr(self._separators[0])))
        data, text_bounds = utf8_bytes(pc.binary_join_element_wise(texts, *parts))
        raw = data.tobytes()
        inside = np.frombuffer(b"\0" + raw.translate(self._inside), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        letters = raw.translate(_LOWER_CASE if lower else None, self._separators)
        values = to_strings(letters, sizes_to_offsets(ends - starts))
        return Words(values, np.searchsorted(starts, text_bounds))


class WordCache:
    """Remembers what a costly function of words has returned, for words of ``capacity`` bytes.

    It keeps the first words that it meets, since those tend to be the common ones. A word is found
    by its fingerprint and then compared, so a collision only costs a repeated computation.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 40 << 20
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        # It starts with a null, so that every search ends at some entry.
        self._words = pa.nulls(1, pa.large_string())
        self._values = pa.nulls(1, compute([]).type)
        self._sorted_keys = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """The function's value for each word."""
        keys = fingerprints(words)
        places = np.empty(len(words), np.int32)
        ascending = np.argsort(keys)
        nearest = np.searchsorted(self._sorted_keys, keys[ascending])
        places[ascending] = self._places.take(nearest, mode="clip")
        is_new = pc.not_equal(self._words.take(places), words).fill_null(True)
        new = words.filter(is_new).dictionary_encode()
        places[is_new.to_numpy(zero_copy_only=False)] = (
            len(self._words) + new.indices.to_numpy()
        )
        # By way of NumPy, since Arrow's own conversion to a list takes ten times as long.
        computed = self._compute(new.dictionary.to_numpy(zero_copy_only=False).tolist())
        values = pa.concat_arrays([self._values, computed])
        if self._words.nbytes + new.dictionary.nbytes <= self._capacity:
            self._remember(new.dictionary, values)
        return values.take(places)

    def _remember(self, new: pa.Array, values: pa.Array) -> None:
        keys = fingerprints(new)
        ascending = np.argsort(keys)
        gaps = np.searchsorted(self._sorted_keys, keys[ascending])
        self._sorted_keys = np.insert(self._sorted_keys, gaps, keys[ascending])
        self._places = np.insert(self._places, gaps, len(self._words) + ascending)
        self._words, self._values = pa.concat_arrays([self._words, new]), values


#: Words between ASCII white space.
WHITESPACE_SPLITTER = WordSplitter(string.whitespace)
#: Words of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC_SPLITTER = WordSplitter(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
