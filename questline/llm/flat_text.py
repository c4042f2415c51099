"""Text columns as flat byte arrays, so that numpy works on many whole texts at once.

A task receives Arrow batches; :func:`text_slices` cuts them into runs of whole
texts of about two megabytes (a longer text is a run of its own) and hands out
their UTF-8 bytes without creating Python strings.  Nulls read as empty texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, offsets)``: text ``i`` of ``rows`` is ``data[offsets[i]:offsets[i + 1]]``."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            part = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[part[0] : part[-1]], part - part[0]
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (run of bytes that aren't white space), and each text's first word."""
    inside = ~WHITE_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[firsts] |= inside[firsts]
    ends[lasts] |= inside[lasts]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; it depends on nothing but those bytes."""
    global _powers
    if len(_powers[0]) < len(data):
        size = max(len(data), SLICE_BYTES)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    up, down = _powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    # An empty span at the end of the data has no power of its own; its sum is 0 anyway.
    raw = (sums[ends] - sums[starts]) * down[np.minimum(starts, len(down) - 1)]
    return mix(raw)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s : s + n]`` for each start and length."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class SpanCodes:
    """Token ids of text spans, each distinct span encoded once and remembered.

    ``encode`` maps a list of strings to one id list each.  At most ``limit``
    spans are remembered; beyond that the memory starts afresh, which costs
    time but never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], limit: int = 1 << 20):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._where = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans, concatenated, and how many each span has."""
        keys, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._limit:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            coded = self._encode([data[a:b].tobytes().decode() for a, b in spans])
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            begin = len(self._ids) + np.cumsum(lengths) - lengths
            self._keys = np.insert(self._keys, at[new], keys[new])
            self._where = np.insert(self._where, at[new], len(self._starts) + np.arange(len(new)))
            self._starts, self._lengths = np.append(self._starts, begin), np.append(self._lengths, lengths)
            self._ids = np.concatenate([self._ids, *coded]).astype(np.int32)
            at = np.searchsorted(self._keys, keys)
        where = self._where[at][back]
        lengths = self._lengths[where]
        return ragged_take(self._ids, self._starts[where], lengths), lengths


def token_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where no token of a word-splitting tokenizer can span the cut.

    The cuts lie before a space or line feed that follows a visible character
    (ASCII, or U+00C0 to U+00FF).  Each such tokenizer starts a new word there,
    so the ids of the chunks add up to those of the text.  Returns starts, ends
    and each text's first chunk.
    """
    cut = np.zeros(len(data), bool)
    visible = (data > 0x20) & (data < 0x7F)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    cut[1:] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (visible | latin)[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)
