"""Hashes of the words and word shingles of whole text columns, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` count as ``a-z``. The text's bytes are
processed in pieces cut at white space, so memory stays bounded however long a
text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, digits and characters beyond ASCII.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_PRIME, _PIECE + 4096)
_DOWN = _powers(_PRIME_INVERSE, _PIECE + 4096)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes before a white-space byte about every ``_PIECE`` bytes."""
    start, total = 0, len(raw)
    while start < total:
        end = min(start + _PIECE, total)
        while end < total:
            blanks = np.flatnonzero(_SPACE[raw[end : end + 65536]])
            if len(blanks):
                end += int(blanks[0])
                break
            end = min(end + 65536, total)
        yield start, end
        start = end


def word_hashes(
    texts: pa.Array, separators: np.ndarray = _SPACE, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.

    ``separators`` says for each byte value whether it ends a word; white space
    always must. With ``prefix`` only so many leading bytes of a word count.
    """
    return byte_word_hashes(*text_bytes(texts), separators, prefix)


def byte_word_hashes(
    raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _SPACE, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` of texts given as :func:`text_bytes` returns them."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    up, down = _UP, _DOWN
    for begin, end in _pieces(raw):
        piece = raw[begin:end]
        n = len(piece)
        if n > len(up):
            up, down = _powers(_PRIME, n), _powers(_PRIME_INVERSE, n)
        word = ~separators[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        texts_here = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end)] - begin
        first[texts_here] = word[texts_here]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        if prefix is not None:
            e = np.minimum(e, s + prefix - 1)
        total = np.cumsum(_BYTE_CODE[piece] * up[:n])
        before = np.where(s > 0, total[s - 1], np.uint64(0))
        hashes.append(mix((total[e] - before) * down[s]))
        starts.append(s + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of every run of ``size`` words; a shorter text is one run of all its words."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _PRIME)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(size):
        runs += padded[j : j + len(words)] * weights[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at = bounds[short]
        alone = np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            alone += np.where(counts[short] > j, padded[at + j] * weights[j], np.uint64(0))
        runs[at] = alone
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(kept)])
    where = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], kept)
    return mix(runs[where]), offsets
