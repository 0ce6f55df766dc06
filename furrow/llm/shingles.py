"""Word shingles as 64-bit hashes, computed inside tasks.

A word's hash is a polynomial over its bytes, modulo 2**64, with a random
value for every byte. One running sum over a piece of text gives the hashes of
all its words at once.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_VALUES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C13

# Odd multipliers that give each word of a shingle its own weight, and the two
# constants of the 64-bit finalizer (MurmurHash3).
_PLACES = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_MIX_1, _MIX_2, _SHIFT = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33)

# Powers of the base and of its inverse, as far as any piece has needed them.
_POWERS: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(size, PIECE + 1024), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> _SHIFT)) * _MIX_1
    x = (x ^ (x >> _SHIFT)) * _MIX_2
    return x ^ (x >> _SHIFT)


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts = edges[::2]
    return (sums[edges[1::2]] - sums[starts]) * down[starts], starts


def located_words(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of UTF-8 ``text``, with A to Z lower-cased, and
    the byte at which it starts.

    Words are runs of bytes other than ASCII white space (space, tab, line
    feed, vertical tab, form feed, carriage return)."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if len(data) <= PIECE:
        return _piece_hashes(data)
    # Long texts go piece by piece, each cut at white space.
    found, places, start = [], [], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        hashes, starts = _piece_hashes(data[start:end])
        found.append(hashes)
        places.append(starts + start)
        start = end
    return np.concatenate(found), np.concatenate(places)


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hashes of all words of a text, in order."""
    return located_words(text)[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorts ``values`` in place."""
    values.sort()
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_hashes(text: bytes | None, width: int = 5) -> np.ndarray:
    """The hashes of all runs of ``width`` words, in order, with repeats.

    A text of fewer words gives its whole word sequence as one shingle; a
    text without words (or null) gives none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        total += words[place : place + len(total)] * _PLACES[place]
    return mixed(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return distinct(shingle_hashes(text, width))
