"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts stay
in Arrow's buffers: no Python string is made per word, so a task hashes tens
of megabytes a second and holds a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

# Kinds of bytes: a word ends where the kind changes; kind 0 is white space.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
#: Also separates ASCII punctuation (2) from letters, digits and all longer characters (1).
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

_U = np.uint64
_MUL_A, _MUL_B = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any bits of the result may serve as a hash."""
    x = x ^ (x >> _U(32))
    x *= _MUL_B
    x ^= x >> _U(29)
    x *= _MUL_A
    x ^= x >> _U(32)
    return x


@dataclass
class Words:
    """The words of consecutive texts.

    Words ``first[i]:first[i + 1]`` belong to text ``i``; ``start`` and ``end``
    are byte positions in ``data``, where text ``i`` begins at ``text_start[i]``.
    """

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text's number for every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; words of up to seven bytes never collide with each other."""
        return hash_ranges(self.data, self.start, self.end)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the byte ranges ``data[start:end]``, eight bytes of all ranges at a time."""
    blocks = np.concatenate([data, np.zeros(16 - len(data) % 8, dtype=np.uint8)]).view("<u8")

    def load(at, size):
        shift = ((at & 7) << 3).astype(_U)
        low = blocks[at >> 3] >> shift
        high = (blocks[(at >> 3) + 1] << (_U(63) - shift)) << _U(1)
        return (low | high) & _KEEP[np.minimum(size, 8)]

    size = end - start
    out = mix(load(start, size) ^ (size.astype(_U) << _U(56)))
    longer = np.flatnonzero(size > 8)
    at = start[longer] + 8
    while len(longer):
        left = end[longer] - at
        out[longer] = mix(out[longer] * _MUL_A ^ load(at, left))
        more = left > 8
        longer, at = longer[more], at[more] + 8
    return out


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text borders of an Arrow string array; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data, borders


def split_words(data: np.ndarray, borders: np.ndarray, lower: bool = False, kinds: np.ndarray = WORDS) -> Words:
    """Find the words of the texts between ``borders``; ``lower`` maps A-Z to a-z first."""
    base = borders[0]
    data = data[base:borders[-1]]
    borders = borders - base
    if lower:
        data = _LOWER[data]
    kind = kinds[data]
    full = borders[:-1] < borders[1:]
    change = np.ones(len(kind) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[borders[:-1][full]] = True
    inside = kind != 0
    start = np.flatnonzero(change[:-1] & inside)
    end = np.flatnonzero(change[1:] & inside) + 1
    return Words(data, borders[:-1], np.searchsorted(start, borders), start, end)


def word_chunks(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS,
                chunk_bytes: int = CHUNK_BYTES, most_texts: int | None = None) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(from, to, words)`` for runs of whole texts of about ``chunk_bytes`` each, at most ``most_texts``."""
    if not len(texts):
        return
    data, borders = text_buffers(texts)
    at = 0
    while at < len(borders) - 1:
        to = int(np.searchsorted(borders, borders[at] + chunk_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(borders) - 1, at + (most_texts or len(borders)))
        yield at, to, split_words(data, borders[at:to + 1], lower, kinds)
        at = to


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two pieces of text, one after the other."""
    return mix(left * _MUL_A + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words, as long as ``words``.

    Runs of doubled length are hashed from two halves, the asked length from
    two overlapping ones.  The last ``length - 1`` entries have no full run;
    they, and runs across two texts, are for the caller to leave out.
    """
    out, have = words, 1
    while have < length:
        step = min(have, length - have)
        ahead = np.zeros_like(out)
        ahead[:len(out) - step] = out[step:]
        out, have = join_hashes(out, ahead), have + step
    return out


def full_windows(words: Words, length: int) -> np.ndarray:
    """Whether a run of ``length`` words that starts at each word stays within its text."""
    return np.arange(len(words.start)) + length <= np.repeat(words.first[1:], words.counts)
