"""A wavelet matrix: a sequence of ids as bit-planes that can be searched.

Plane 0 holds the ids' highest bits in order. Each further plane holds the
next bit, with the ids that had a 0 before those that had a 1. Ranks (how
many ones come before a place) and selects (where the n-th one is) on the
planes give any id, the count of an id and its places, without decoding
the rest. Ranks are stored for every block of 512 bits.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length = length
        self.zeros = zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(levels - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << level)) != 0
            plane = np.zeros(-(-max(1, len(ids)) // BLOCK) * BLOCK // 8, np.uint8)
            packed = np.packbits(ones)
            plane[:len(packed)] = packed
            per_block = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
            low = np.compress(~ones, rest)
            zeros.append(len(low))
            rest = np.concatenate([low, np.compress(ones, rest)])
        return cls(len(ids), zeros, planes, ranks)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.length).view(bool)

    def _rank(self, plane: int, place: int) -> int:
        """Ones before `place`."""
        block = place // BLOCK
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return int(self.ranks[plane][block]) + int(bits[:place % BLOCK].sum())

    def _select(self, plane: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """The places of the ones (or zeros) numbered `nth`, from 0."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, BLOCK // 8)[block], axis=1) == one
        inside = np.cumsum(bits, axis=1, dtype=np.int32) == (nth - before[block] + 1)[:, None]
        return block * BLOCK + inside.argmax(axis=1)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones, zeros = self._bits(plane), self.zeros[plane]
            upper = np.empty_like(values)
            upper[np.flatnonzero(~ones)] = values[:zeros]
            upper[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - plane))
            values = upper
        return values

    def __getitem__(self, place: int) -> int:
        value = 0
        for plane, zeros in enumerate(self.zeros):
            one = int(self.planes[plane][place // 8]) >> (7 - place % 8) & 1
            before = self._rank(plane, place)
            place = zeros + before if one else place - before
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the ids equal to `value` within [start, end) lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._rank(plane, start), self._rank(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often `value` occurs in [start, end)."""
        low, high = self._range(value, start, self.length if end is None else end)
        return high - low

    def places(self, value: int) -> np.ndarray:
        """All places of `value`, ascending."""
        places = np.arange(*self._range(value, 0, self.length))
        for plane in range(len(self.planes) - 1, -1, -1):
            if not len(places):
                break
            one = bool(value >> (len(self.planes) - 1 - plane) & 1)
            places = self._select(plane, one, places - self.zeros[plane] if one else places)
        return places
