"""Vectorised words and hashes over the text column of an Arrow batch.

Texts are handled as the UTF-8 bytes Arrow already holds, a slice of whole
documents at a time, so no Python string is made and memory stays bounded by
the slice (or by one document, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
SLICE_BYTES = 1 << 20
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (an invertible mix)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Hasher:
    """Polynomial hashes of any byte span from one running sum, modulo 2^64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.table = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def running(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data``; element i covers the first i bytes."""
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        terms = self.table[data]
        terms *= self.powers[:len(data)]
        np.cumsum(terms, out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans [start, end)."""
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hashes of every ``width``-byte window, by its first byte."""
        count = max(0, len(sums) - width)
        return mixed((sums[width:] - sums[:count]) * self.inverses[:count])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring elements, by the first one."""
    factor, out, covered, block, width = 0xD6E8FEB86659FD93, None, 0, hashes, 1
    while True:
        if size & width:
            if out is None:
                out = block
            else:
                count = max(0, min(len(out), len(block) - covered))
                out = out[:count] * np.uint64(pow(factor, width, 2**64)) + block[covered:covered + count]
            covered += width
        if covered == size:
            return mixed(out)
        count = max(0, len(block) - width)
        block = block[:count] * np.uint64(pow(factor, width, 2**64)) + block[width:]
        width *= 2


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents: (first row, bytes, bounds).

    ``bounds`` has one more element than the run has documents; document k
    holds bytes [bounds[k], bounds[k + 1]). A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that don't cross documents.

    Returns the runs' starts and ends and, for each document, the index of
    its first run (with a closing element, as ``bounds``).
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, as ``runs`` gives them."""
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    return runs(inside[data], bounds)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
