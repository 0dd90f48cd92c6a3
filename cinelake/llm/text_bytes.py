"""Fast numpy views of text columns: UTF-8 bytes, words and fingerprints.

Texts are handled as the bytes that Arrow already holds, a few hundred
kilobytes at a time, so a task's memory does not depend on how many rows a
batch has, only on its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; small enough for a processor's cache.
PIECE = 1 << 19

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\v\f\r"

WORD = np.ones(256, bool)
WORD[list(SPACES)] = False

#: Digits, lower-case Latin letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {False: np.ones(1, np.uint64), True: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the fingerprint base (or of its inverse) modulo 2**64."""
    if len(_powers[inverse]) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(n, PIECE + (PIECE >> 1)), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, data, begins)`` for runs of whole texts of about :data:`PIECE` bytes:
    the first text's row, the texts' UTF-8 bytes one after another, and where each
    begins, with the end as last entry. A null text has no bytes."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.fill_null("") if chunk.null_count else chunk
        kind = np.int64 if pa.types.is_large_string(chunk.type) else np.int32
        _, offsets, data = chunk.buffers()
        at = np.frombuffer(offsets, kind, len(chunk) + 1, chunk.offset * np.dtype(kind).itemsize).astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(at, at[first] + PIECE, "right")) - 1)
            yield row + first, data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last
        row += len(chunk)


def word_spans(data: np.ndarray, begins: np.ndarray, inside: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; ``inside`` tells which bytes belong to words.
    A word never reaches from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mask = inside[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(mask[1:], mask[:-1], out=edge[1:-1])
    edge[begins] = True
    at = np.flatnonzero(edge)
    keep = mask[at[:-1]]
    return at[:-1][keep], at[1:][keep]


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the fingerprint of any span follows, see :func:`spans_hash`."""
    out = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= powers(len(data))
    np.cumsum(terms, out=out[1:])
    return out


def spans_hash(running: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each span; equal bytes give equal fingerprints everywhere."""
    h = running[end] - running[begin]
    h *= powers(len(running), inverse=True)[begin]
    return mixed(h)


def windows_hash(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` neighbouring words, given the words' own."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out += words[i : i + n]
    return mixed(out)
