"""Hashed word shingles of texts, computed for many documents at once.

Words are runs between the white space characters \\x20 and \\x09-\\x0D, with A-Z lower-cased.
A text's set holds a 64-bit hash of every run of ``WIDTH`` words; a text with fewer words has
its whole sequence as the only element, and one without words has an empty set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT = _random.integers(0, 1 << 63, WIDTH, dtype=np.uint64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_WHITE] = 0
_POWER = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins and the last one ends."""
    text = pa.concat_arrays([text.cast(pa.large_binary()).fill_null(b"")])
    _, ends, data = text.buffers()
    ends = np.frombuffer(ends, np.int64)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the place of each text's first word (and the end of the last)."""
    white = _WHITE[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    begins[1:] = white[:-1]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~white)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _POWER, np.uint64))
    values = _BYTE[data[starts[0]:]]
    values *= powers[np.arange(len(values)) - np.repeat(starts - starts[0], lengths)]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends)


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's shingles."""
    words, first = word_hashes(*text_bytes(text))
    runs = len(words) - WIDTH + 1
    if runs > 0:
        joined = words[:runs] * _PLACE[0]
        for k in range(1, WIDTH):
            joined += words[k:k + runs] * _PLACE[k]
        joined = mixed(joined)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WIDTH:
            found = np.sort(joined[a:b - WIDTH + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = (words[a:b] * _PLACE[:b - a]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mixed(whole + _SHORT[b - a]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
