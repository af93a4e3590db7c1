"""Words and word n-grams of many texts as numbers, computed on whole Arrow buffers.

A word is a run of bytes without ASCII white space.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa

from furrow.llm.batches import remembered

_BASE = 0x9E3779B97F4A7C15 | 1
SPACES = b"\t\n\v\f\r "


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@remembered
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


class Words:
    """The words of an array of texts: where each starts, its text's row, and its hash."""

    def __init__(self, texts: pa.Array) -> None:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.data, offsets = data, offsets - offsets[0]
        filled = np.isin(np.arange(256), list(SPACES), invert=True)[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(filled & (edge[:-1] | ~np.append(False, filled[:-1])))
        self.ends = np.flatnonzero(filled & (edge[1:] | ~np.append(filled[1:], False))) + 1
        self.first = np.searchsorted(self.starts, offsets)  # each text's first word, and the end
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        ups, downs = _powers(1 << max(0, len(data)).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * ups[:len(data)])])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * downs[self.starts])

    def ngrams(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and rows of the runs of n words of a text; a text with fewer words has one run of all."""
        hashes = self.hashes if hashes is None else hashes
        ends = np.repeat(self.first[1:], self.counts)
        places = np.arange(len(hashes))
        total = np.zeros(len(hashes), np.uint64)
        padded = np.append(hashes, np.zeros(n, np.uint64))
        for k in range(n):
            inside = places + k < ends
            total = mixed(total + np.uint64((k + 1) * _BASE % (1 << 64))) + np.where(inside, padded[k:k + len(hashes)], np.uint64(0))
        runs = (places + n <= ends) | (places == np.repeat(self.first[:-1], self.counts))
        return mixed(total[runs]), self.rows[runs]
