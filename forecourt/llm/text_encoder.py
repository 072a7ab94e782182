"""Encode text with the tokenizers library, tokenizing each distinct word once where possible."""

import os
import re
import string
from array import array
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from forecourt.llm.words import WHITESPACE_SPLITTER, WordCache

_ID_BYTES = 4

# A plain word is Latin-1 letters, which normalization never combines, plus trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"


class TextEncoder:
    """Encodes texts with a JSON-serialized tokenizer and appends ``end_id`` to each.

    If the tokenizer ignores whitespace and case, splits punctuation from letters, and uses an
    end-of-word suffix, a text is encoded by concatenating the token ids of its words.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._works_by_word:
            words = WHITESPACE_SPLITTER.split(texts, lower=False)
            unique_words, indices = words.numbered()
            encoded = self._ids_of_words(unique_words).take(indices)
            text_offsets = words.bounds
        else:
            encoded = self._encode_each(texts.to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        _, byte_offsets, data = encoded.buffers()
        id_offsets = np.frombuffer(byte_offsets, np.int64)[text_offsets] // _ID_BYTES
        ids = np.frombuffer(data or b"", np.uint32, id_offsets[-1])
        return np.insert(ids, id_offsets[1:], self._end_id), np.diff(id_offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        tokenizer = self._tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix or any(
            re.search(rf"{_PLAIN_WORD_PATTERN}|\s", token) for token in added_tokens
        ):
            return False
        probes = ["'s", "2,", *(_LETTERS + mark for mark in _PUNCTUATION)]
        if len(self._encode_letters([_LETTERS.lower()])) != 1:
            return False
        probe_ids = b"".join(
            self._ids_of_words(pa.array(probes, pa.large_string())).to_pylist()
        )
        variants = [space + (2 * space).join(probes) for space in string.whitespace]
        return all(
            _encode_ids(tokenizer, text) == probe_ids
            for text in [" ".join(probes), *variants]
        )

    @cached_property
    def _memos(self) -> tuple[WordCache, WordCache]:
        return WordCache(self._encode_letters), WordCache(self._encode_each)

    @cached_property
    def _spellings(self) -> list[str]:
        """The pre-tokenized form of each Latin-1 letter, indexed by code point."""
        char_map = [*map(chr, range(256))]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in _LETTERS if pre_tokenizer else "":
            char_map[ord(letter)] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return char_map

    @cached_property
    def _bare(self) -> tuple[Tokenizer, np.ndarray]:
        """A tokenizer with only the model and whitespace splitting, and an end-of-word id mask."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        suffix = tokenizer.model.end_of_word_suffix
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return tokenizer, np.array([token.endswith(suffix) for token in tokens])

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. ``Word,`` and ``word`` share a cache entry for their letters."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(pc.ascii_rtrim(words.filter(is_plain), _PUNCTUATION))
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words, _LETTERS), words
        ).dictionary_encode()
        letters_cache, remainder_cache = self._memos
        letter_ids = letters_cache(letters)
        remainder_ids = remainder_cache(remainders.dictionary).take(remainders.indices)
        empty = pa.scalar(b"", pa.large_binary())
        prefix_ids = pc.replace_with_mask(
            pa.repeat(empty, len(words)), is_plain, letter_ids
        )
        return pc.binary_join_element_wise(prefix_ids, remainder_ids, empty)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [_encode_ids(self._tokenizer, text) for text in texts], pa.large_binary()
        )

    def _encode_letters(self, words: list[str]) -> pa.Array:
        """Encode lowercase words, which need no normalization, in space-joined batches."""
        tokenizer, is_word_end = self._bare
        texts = (
            " ".join(batch).translate(self._spellings) for batch in batched(words, 256)
        )
        ids = b"".join(_encode_ids(tokenizer, text) for text in texts)
        offsets = np.append(
            0, np.flatnonzero(is_word_end[np.frombuffer(ids, np.uint32)]) + 1
        )
        buffers = [None, pa.py_buffer(_ID_BYTES * offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_ids(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()
