"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Its hash is a polynomial over random codes of its bytes, finished by a
bit mixer; a window of words is a polynomial over the hashes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_U64 = np.uint64
_codes = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=_U64) | _U64(1)
_lower = np.arange(256)
_lower[65:91] += 32
_white = np.isin(np.arange(256), [32, *range(9, 14)])
_letter = (np.arange(256) >= 128) | ((_lower >= 97) & (_lower < 123))

#: A code for each byte; bytes with code 0 separate words and add nothing to a hash.
EXACT = np.where(_white, _U64(0), _codes)
#: No byte separates words: a text is a single one.
ALL_BYTES = _codes
#: As ``EXACT``, with A-Z read as a-z.
LOWER = np.where(_white, _U64(0), _codes[_lower])
#: Lower-cased runs of letters: every other ASCII character separates words.
LETTERS = np.where(_letter, _codes[_lower], _U64(0))
#: The same, with digits as letters.
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = _codes[48:58]
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[_letter] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48
_SHAPES[_white] = 32
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_powers = np.ones(1, _U64)


def _powers_of_base(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 12), _BASE, _U64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=_U64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last ends.
    A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks] or
                                 [pa.array([], pa.large_string())])
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def _slices(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE_BYTES`` each; a longer text is a run of its own."""
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, "right")) - 1)
        yield low, high
        low = high


def word_hashes(texts: pa.Array | pa.ChunkedArray,
                codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (then the
    total). ``codes`` says which bytes separate words and which count as equal."""
    return hash_words(*text_bytes(texts), codes)


def word_heads(texts: pa.Array | pa.ChunkedArray, codes: np.ndarray,
               length: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` of the first ``length`` bytes of each word."""
    return hash_words(*text_bytes(texts), codes, length)


def hash_words(data: np.ndarray, at: np.ndarray, codes: np.ndarray,
               length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` of texts given as bytes and where each starts."""
    hashes, firsts, total = [], [np.zeros(1, np.int64)], 0
    for low, high in _slices(at):
        chunk, edges = codes[data[at[low]:at[high]]], at[low:high + 1] - at[low]
        solid = chunk != 0
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        heads = edges[:-1][edges[:-1] < edges[1:]]
        begins[heads] = solid[heads]
        starts = np.flatnonzero(begins)
        if len(starts):
            lengths = np.diff(starts, append=len(chunk))
            place = np.arange(starts[0], len(chunk)) - np.repeat(starts, lengths)
            powers = _powers_of_base(int(lengths.max()))[:int(lengths.max())].copy()
            if length is not None:
                powers[length:] = 0
            hashes.append(mix(np.add.reduceat(chunk[starts[0]:] * powers[place],
                                              starts - starts[0])))
        firsts.append(np.searchsorted(starts, edges[1:]) + total)
        total += len(starts)
    return (np.concatenate(hashes) if hashes else np.zeros(0, _U64)), np.concatenate(firsts)


def word_shapes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` of how words look: runs of small letters, of capitals and of digits
    count as one character each, and so do runs of one and the same other character."""
    data, at = text_bytes(texts)
    look = _SHAPES[data]
    kept = np.ones(len(look), bool)
    kept[1:] = look[1:] != look[:-1]
    kept[at[:-1][at[:-1] < at[1:]]] = True
    return hash_words(look[kept], np.concatenate([[0], np.cumsum(kept)])[at], EXACT)


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word between white space begins and ends among the bytes, and the index of
    each text's first word (then the total)."""
    solid = np.concatenate([[False], ~_white[data], [False]])
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = at[(at > 0) & (at < len(data))]
    begins[inner] = solid[inner + 1]
    ends[inner - 1] = solid[inner]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, at)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` neighbouring entries, built by doubling."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, _U64)
    out, done, block, size = np.zeros(n, _U64), 0, hashes, 1
    while True:
        if width & size:
            out += _U64(pow(_WINDOW_BASE, done, 1 << 64)) * block[done:done + n]
            done += size
        if size * 2 > width:
            return mix(out)
        block = block[:-size] + _U64(pow(_WINDOW_BASE, size, 1 << 64)) * block[size:]
        size *= 2


def window_starts(firsts: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which a window of ``width`` words of one text starts."""
    n = max(0, int(firsts[-1]) - width + 1)
    ends = np.repeat(firsts[1:], np.diff(firsts))[:n]
    return np.flatnonzero(np.arange(n) + width <= ends)
