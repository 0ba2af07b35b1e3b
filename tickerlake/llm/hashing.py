"""64-bit hashes of many byte strings or word sequences at once, in numpy.

The hash of a sequence is a polynomial in ``BASE`` over its symbols' random
numbers, modulo 2**64, so that differences of running sums give the hash of
any part of a longer sequence.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_NUMBERS = np.random.default_rng(2).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. ``count`` - 1, kept for the next call."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits; equal values stay equal, others stay apart."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(29))


def running(numbers: np.ndarray) -> np.ndarray:
    """Running polynomial sums over the symbols' numbers, starting with zero."""
    sums = np.zeros(len(numbers) + 1, np.uint64)
    np.cumsum(numbers * _powers_of(BASE, len(numbers)), out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` to ``ends`` (exclusive) of a sequence."""
    return mixed((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(sums))[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text.

    Words are runs of anything but ASCII white space.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _WHITE[joined]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return part_hashes(running(BYTE_NUMBERS[joined]), starts, ends), np.diff(np.searchsorted(starts, offsets))
