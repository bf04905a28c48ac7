"""Hashes of all words or byte strings of a text at once, with numpy.

Every hash is a function of the content alone, so equal strings get equal
hashes in every task.
"""

from __future__ import annotations

import numpy as np

UNIT = np.uint64(0x5851F42D4C957F2D)
UNIT_INVERSE = np.uint64(pow(int(UNIT), -1, 2**64))
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers; different integers stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of the hash base and of its inverse, grown as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up, self.down = (np.full(size, unit, np.uint64) for unit in (UNIT, UNIT_INVERSE))
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)


POWERS = Powers()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a text's bytes, from which :func:`stretch_hashes` takes any stretch."""
    POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS.up[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end, wherever in the text they lie."""
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text: runs of bytes other than blank, tab, line feed and their kin."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a text, in order."""
    starts, ends = word_spans(data)
    return stretch_hashes(prefix_sums(data), starts, ends)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    codes = mixed(words[:n])
    for k in range(1, size):
        codes = mixed(codes + words[k : k + n])
    return codes
