"""An adaptive context-mixing range coder for token ids.

Three models predict each id: its frequency so far (order 0), the last successor of the previous id
(order 1), and the last successor of the previous two ids (order 2). Their mixture drives an
arithmetic coder, with weights based on each model's accumulated credit in the same mixer context.
All arithmetic uses integers, so decoding is deterministic across machines.

All state is reset at the start of a block. Blocks can therefore be decoded independently, and
thousands are coded in parallel, one per array lane. The block layout is (little-endian)::

    CRC-32 of the rest (4 bytes) | "CMR1" | number of ids (2) | CRC-32 of the ids as uint32 (4)
    | length of the alphabet (2) | the alphabet: the block's distinct ids | the range code
"""

import struct
from collections.abc import Iterator, Sequence
from copy import copy
from itertools import batched, pairwise
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, differs_from_previous
from forecourt.llm.packing import pack, unpack

_SYMBOL_BITS = 12
BLOCK_IDS = 1 << _SYMBOL_BITS
#: Number of blocks coded in parallel.
LANES = 2048
# Number of lanes updated together per stride, chosen so that their tables fit in the CPU cache.
_GROUP_LANES = 64

_MAGIC = b"CMR1"
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<4sHIH")

# The coder's range is up to 62 bits wide. Renormalization emits 32 bits when fewer than 30 remain.
_RANGE_BITS, _WORD_BITS = 62, 32
_RENORM_BITS = _RANGE_BITS - _WORD_BITS
_RENORM_THRESHOLD = 1 << _RENORM_BITS

# Models are updated only between strides, so the encoder can predict a whole stride at once.
_STRIDE_ENDS = (16, 64, 144, *range(256, BLOCK_IDS + 1, 256))
_WEIGHT_SCALE = 1 << 10
_FULL_CREDIT = np.int32(128)
_ORDER2_SLOTS = 1 << 10
# A mixer context encodes the run length of each prediction (0 to 3) and whether the two agree.
_MIXER_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextPrediction(NamedTuple):
    """An order-1 or order-2 prediction: the ``symbol`` seen the last ``run`` times in a context."""

    slot: np.ndarray
    symbol: np.ndarray
    run: np.ndarray


class _Mixture(NamedTuple):
    """Mixed frequencies: symbol count times ``weight0``, plus each matching prediction's mass."""

    order1: _ContextPrediction
    order2: _ContextPrediction
    situation: np.ndarray
    weight0: np.ndarray
    mass1: np.ndarray
    mass2: np.ndarray


class _SymbolLookup:
    """A rank bit vector that maps a position in the cumulative counts to its symbol.

    Each entry covers 32 positions. Its low bits mark the positions where a symbol's interval ends,
    and its high bits hold the number of intervals that end in earlier entries.
    """

    def __init__(self, counts: np.ndarray) -> None:
        ends = counts.cumsum(dtype=np.int32)
        is_end = np.zeros((ends[-1] // 32 + 1) * 32 + 1, bool)
        is_end[ends] = True
        bits = np.packbits(is_end[1:], bitorder="little").view("<u4")
        self._entries = sizes_to_offsets(np.bitwise_count(bits))[:-1] << 32 | bits

    def of(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of symbol intervals that end before each position."""
        entries = _look_up(self._entries, positions >> 5)
        return (entries >> 32) + np.bitwise_count(entries & (1 << (positions & 31)) - 1)


class _Mixer:
    """Model state for all lanes, with one array row per lane.

    A symbol is an id's index in the alphabet of its block. ``total`` is the sum of all frequencies.
    """

    def __init__(self, alphabet_sizes: Sequence[int]) -> None:
        lanes = np.arange(len(alphabet_sizes))[:, None]
        offsets = sizes_to_offsets(alphabet_sizes)
        self._first = offsets[:-1, None]
        n_symbols = offsets[-1]
        self._counts = np.ones(n_symbols, np.int32)
        self._counted = np.array(alphabet_sizes, np.int32)[:, None]
        self._guesses = np.zeros(n_symbols + len(lanes) * _ORDER2_SLOTS, np.int16)
        self._first_pair = n_symbols + lanes * _ORDER2_SLOTS
        # Credit of both predictions per mixer context, initialized to favor long runs.
        contexts = np.tile(np.arange(_MIXER_CONTEXTS, dtype=np.int32), len(lanes))
        self._credits = np.stack([contexts & 3, contexts >> 2 & 3]) * _FULL_CREDIT
        self._credit_on_offer = self._credits[0] + self._credits[1] + 4 * _FULL_CREDIT
        self._first_situation = lanes * _MIXER_CONTEXTS
        self.refresh()

    def groups(self) -> Iterator[tuple[slice, Self]]:
        """Yield each group of lanes with a mixer that shares this mixer's tables."""
        for start in range(0, len(self._first), _GROUP_LANES):
            lanes = slice(start, start + _GROUP_LANES)
            group = copy(self)
            group._first, group._first_pair = (
                self._first[lanes],
                self._first_pair[lanes],
            )
            group._first_situation = self._first_situation[lanes]
            group._counted = self._counted[lanes]
            yield lanes, group

    def predict(self, prev2: np.ndarray, prev1: np.ndarray) -> _Mixture:
        """Return the mixture for the next symbol, given the previous two."""
        order1 = self._guess(self._first + prev1)
        order2 = self._guess(
            self._first_pair + ((prev1 * 633 + prev2) & (_ORDER2_SLOTS - 1))
        )
        agree_bit = ((order1.symbol ^ order2.symbol) - 1 >> 15) & 16
        context = self._first_situation + (order1.run | order2.run << 2 | agree_bit)
        weights = _look_up(self._weights, context)
        weight1, weight2 = weights >> 16, weights & 0xFFFF
        masses = weight1 * self._counted, weight2 * self._counted
        return _Mixture(
            order1, order2, context, _WEIGHT_SCALE - weight1 - weight2, *masses
        )

    def predict_stride(self, stride: np.ndarray) -> tuple[_Mixture, np.ndarray]:
        """Return a stride's mixtures and symbols, excluding each lane's two context symbols."""
        stride = np.ascontiguousarray(stride)
        return (
            self.predict(stride[:, :-2], stride[:, 1:-1].copy()),
            stride[:, 2:].copy(),
        )

    def interval(
        self, mixture: _Mixture, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start (cumulative frequency) and size (frequency)."""
        order0 = _look_up(self._order0, self._first + symbols)
        start = mixture.weight0 * (order0 >> 16)
        size = mixture.weight0 * (order0 & 0xFFFF)
        for prediction, mass in (mixture.order1, mixture.mass1), (
            mixture.order2,
            mixture.mass2,
        ):
            start += mass * (prediction.symbol < symbols)
            size += mass * (prediction.symbol == symbols)
        return start, size

    def symbol_at(self, mixture: _Mixture, points: np.ndarray) -> np.ndarray:
        """Find the symbol at each point: subtract the prediction masses, then search the counts."""
        order1, order2, _, weight0, mass1, mass2 = mixture
        start1 = weight0 * (_look_up(self._order0, self._first + order1.symbol) >> 16)
        start2 = weight0 * (_look_up(self._order0, self._first + order2.symbol) >> 16)

        def subtract_order2_mass(points: np.ndarray) -> np.ndarray:
            return np.maximum(np.minimum(points, start2), points - mass2)

        # Subtract a prediction's mass from points past its start, clamping them at that start.
        points = points.astype(np.int32)
        before_order1 = np.minimum(subtract_order2_mass(points), start1)
        order0_points = np.maximum(before_order1, subtract_order2_mass(points - mass1))
        if self._owners is None:
            self._owners = _SymbolLookup(self._counts)
        return self._owners.of(self._base + order0_points // weight0) - self._first

    def learn(self, mixture: _Mixture, symbols: np.ndarray, sizes: np.ndarray) -> None:
        """Record a stride for :meth:`refresh`, crediting hits with their share of the interval."""
        predictions = (mixture.order1, mixture.mass1), (mixture.order2, mixture.mass2)
        for (prediction, mass), credit in zip(predictions, self._credits):
            is_hit = prediction.symbol == symbols
            run = (prediction.run - (prediction.run == 3)) * is_hit + 1
            self._guesses[prediction.slot.ravel()] = (symbols << 2 | run).ravel()
            hits = np.flatnonzero(is_hit)
            shares = mass.take(hits) * _FULL_CREDIT // sizes.take(hits)
            np.add.at(credit, mixture.situation.take(hits), shares)
        np.add.at(self._credit_on_offer, mixture.situation.ravel(), _FULL_CREDIT)
        np.add.at(self._counts, (self._first + symbols).ravel(), np.int32(1))
        self._counted += symbols.shape[1]

    def refresh(self) -> None:
        """Rebuild the prediction tables. Each entry packs two values to save a lookup."""
        lane_totals = self._counted.ravel()
        # Subtract the previous lane's total to restart the cumulative sum in each lane.
        table = self._counts.copy()
        table[self._first[1:, 0]] -= lane_totals[:-1]
        table.cumsum(dtype=np.int32, out=table)
        table -= self._counts
        table <<= 16
        table |= self._counts
        self._order0, self._base, self._owners = (
            table,
            sizes_to_offsets(lane_totals)[:-1, None],
            None,
        )

        weights = self._credits * (_WEIGHT_SCALE - 3) // self._credit_on_offer + 1
        self._weights = weights[0] << 16 | weights[1]
        self.total = lane_totals.astype(np.int64) * _WEIGHT_SCALE

    def _guess(self, slots: np.ndarray) -> _ContextPrediction:
        entries = _look_up(self._guesses, slots)
        return _ContextPrediction(slots, entries >> 2, entries & 3)


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the entries at indices known to be valid. Clipping is the cheapest bounds check."""
    return table.take(indices, mode="clip")


def encode(ids: np.ndarray) -> list[bytes]:
    """Encode uint32 ids as blocks of :data:`BLOCK_IDS` ids each; the last may have fewer."""
    ids = np.ascontiguousarray(ids, "<u4")
    chunks = (ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS))
    return [block for batch in batched(chunks, LANES) for block in _encode_lanes(batch)]


def decode(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. Raise :class:`CorruptBlockError` on corruption."""
    chunks = [
        chunk for batch in batched(blocks, LANES) for chunk in _decode_lanes(batch)
    ]
    return np.concatenate([np.zeros(0, "<u4"), *chunks])


def _encode_lanes(chunks: Sequence[np.ndarray]) -> list[bytes]:
    n_lanes = len(chunks)
    n_steps = max(map(len, chunks))
    # Each chunk is prefixed with two 0 symbols as its initial context. Short chunks are also padded
    # with symbol 0, which only adds trailing zeros to the code. Those are not stored.
    symbols = np.zeros((n_lanes, 2 + n_steps), np.int16)
    alphabets = []
    for lane, chunk in enumerate(chunks):
        # Sorting ids packed with their positions is much faster than an argsort.
        packed = np.sort(chunk.astype(np.int64) << _SYMBOL_BITS | np.arange(len(chunk)))
        is_new = differs_from_previous(packed >> _SYMBOL_BITS)
        symbols[lane, 2:][packed & (BLOCK_IDS - 1)] = is_new.cumsum(dtype=np.int16) - 1
        alphabets.append(packed[is_new] >> _SYMBOL_BITS)

    mixer = _Mixer([len(alphabet) for alphabet in alphabets])
    low, width = np.zeros(n_lanes, np.int64), np.full(n_lanes, 1 << _RANGE_BITS)
    # Row i holds the i-th output word of every lane. Unused rows take no memory.
    words = np.empty(n_steps * n_lanes, np.int64)
    cursor = np.arange(n_lanes)
    for stride in _iter_strides(symbols):
        starts, sizes = np.empty((2, stride.shape[1] - 2, n_lanes), np.int32)
        for lanes, group in mixer.groups():
            mixture, targets = group.predict_stride(stride[lanes])
            start, size = group.interval(mixture, targets)
            group.learn(mixture, targets, size)
            starts[:, lanes], sizes[:, lanes] = start.T, size.T
        for start, size in zip(starts, sizes):
            unit = width // mixer.total
            low += unit * start
            width = unit * size
            (renorm_lanes,) = (width < _RENORM_THRESHOLD).nonzero()
            renorm_low = low[renorm_lanes]
            positions = cursor[renorm_lanes]
            words[positions], cursor[renorm_lanes] = (
                renorm_low >> _RENORM_BITS,
                positions + n_lanes,
            )
            low[renorm_lanes] = (renorm_low & (_RENORM_THRESHOLD - 1)) << _WORD_BITS
            width[renorm_lanes] <<= _WORD_BITS
        mixer.refresh()
    by_lane = words.reshape(n_steps, n_lanes)[: cursor.max() // n_lanes].T.copy()
    codes = (
        _assemble_code(row[:n], end)
        for row, n, end in zip(by_lane, cursor // n_lanes, low.tolist())
    )
    return list(map(_serialize_block, chunks, alphabets, codes))


def _iter_strides(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a view of each stride, including the two preceding context symbols."""
    for start, end in pairwise((0, *_STRIDE_ENDS)):
        if start + 2 < symbols.shape[1]:
            yield symbols[:, start : end + 2]


def _assemble_code(words: np.ndarray, low: int) -> bytes:
    """Combine the words and the final lower bound into one code. A word's 33rd bit is a carry."""
    halves = words, words >> _WORD_BITS
    value, carries = (int.from_bytes(half.astype(">u4").tobytes()) for half in halves)
    code = ((value + (carries << _WORD_BITS)) << _RANGE_BITS) + low
    return code.to_bytes(4 * len(words) + 8).rstrip(b"\0")


def _serialize_block(run: np.ndarray, alphabet: np.ndarray, code: bytes) -> bytes:
    deltas = pack(np.diff(alphabet, prepend=0))
    body = _HEADER.pack(_MAGIC, len(run), crc32(run), len(deltas)) + deltas + code
    return _CHECKSUM.pack(crc32(body)) + body


def _deserialize_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Validate a block and return its id count, id checksum, alphabet and code words."""
    checksum = block[: _CHECKSUM.size]
    body = block[_CHECKSUM.size :]
    if checksum != _CHECKSUM.pack(crc32(body)) or not body.startswith(_MAGIC):
        raise CorruptBlockError("A block's bytes do not match their checksum")
    _, length, ids_checksum, alphabet_bytes = _HEADER.unpack_from(body)
    code_start = _HEADER.size + alphabet_bytes
    (deltas,), code = unpack(body[_HEADER.size : code_start]), body[code_start:]
    words = np.frombuffer(code + bytes(-len(code) % 4), ">u4")
    return length, ids_checksum, deltas.cumsum().astype("<u4"), words


def _decode_lanes(blocks: Sequence[bytes]) -> list[np.ndarray]:
    lengths, checksums, alphabets, codes = zip(*map(_deserialize_block, blocks))
    n_lanes, n_steps = len(blocks), max(lengths)
    padded = np.zeros((n_lanes, 2 + n_steps), np.uint32)
    for row, code in zip(padded, codes):
        row[: len(code)] = code
    words = padded.ravel()
    cursor = np.arange(n_lanes) * (2 + n_steps) + 2

    mixer = _Mixer([len(alphabet) for alphabet in alphabets])
    code_offset = padded[:, 0].astype(np.int64) << _WORD_BITS | padded[:, 1]
    width = np.full(n_lanes, 1 << _RANGE_BITS)
    symbols = np.zeros((n_lanes, 2 + n_steps), np.int16, order="F")
    for stride in _iter_strides(symbols):
        by_step, sizes = stride.T[:, :, None], []
        for prev2, prev1, decoded in zip(by_step, by_step[1:], by_step[2:]):
            mixture = mixer.predict(prev2, prev1)
            unit = width // mixer.total
            decoded[:] = mixer.symbol_at(mixture, (code_offset // unit)[:, None])
            start, size = mixer.interval(mixture, decoded)
            sizes.append(size.ravel())
            code_offset -= unit * start.ravel()
            width = unit * size.ravel()
            (renorm_lanes,) = (width < _RENORM_THRESHOLD).nonzero()
            positions = cursor[renorm_lanes]
            code_offset[renorm_lanes] = (
                code_offset[renorm_lanes] << _WORD_BITS | words[positions]
            )
            cursor[renorm_lanes] = positions + 1
            width[renorm_lanes] <<= _WORD_BITS
        sizes_by_lane = np.array(sizes).T
        for lanes, group in mixer.groups():
            group.learn(
                *group.predict_stride(stride[lanes]), sizes_by_lane[lanes].copy()
            )
        mixer.refresh()

    by_lane = zip(alphabets, np.ascontiguousarray(symbols[:, 2:]), lengths)
    chunks = [alphabet.take(indices[:length]) for alphabet, indices, length in by_lane]
    if tuple(map(crc32, chunks)) != checksums:
        raise CorruptBlockError("A block's ids do not match their checksum")
    return chunks
