"""Finding known passages in texts: folded characters, their q-grams and banded alignment."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

from marketbars.llm.bag_minhash import mix

SPACE = ord(" ")
FILTER_BITS = 22


@functools.cache
def folding() -> np.ndarray:
    """For each character below 65,536: its lower case if it is a letter or digit, else a space."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalnum() else SPACE for c in range(1 << 16)], np.uint32)


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits, with one space for all else between them; and each one's place in `text`."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = np.where(codes < 1 << 16, folding()[np.minimum(codes, (1 << 16) - 1)], codes)
    keep = folded != SPACE
    keep[1:] |= folded[:-1] != SPACE
    places = np.flatnonzero(keep)
    return folded[places], places


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each run of `q` characters, joined from the hashes of shorter runs."""
    if len(codes) < q:
        return np.zeros(0, np.uint64)
    wide = codes.astype(np.uint64)
    found, size = wide, 1
    for bit in f"{q:b}"[1:]:
        found = found[:-size] * np.uint64(pow(0x100000001B3, size, 1 << 64)) + found[size:]
        size *= 2
        if bit == "1":
            found = found[:-1] * np.uint64(0x100000001B3) + wide[size:]
            size += 1
    return mix(found)


class GramIndex:
    """An inverted index from q-gram hashes to the patterns and places that have them."""

    def __init__(self, hashes: list[np.ndarray], places: list[np.ndarray]):
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        flat, place = (np.concatenate([np.zeros(0, t), *x])
                       for x, t in ((hashes, np.uint64), (places, np.int64)))
        order = np.argsort(flat, kind="stable")
        self.hashes, self.owner, self.place = flat[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pattern, place in the pattern and place in `hashes` of every shared q-gram."""
        return next(self.hits_in_parts(hashes, 1 << 62))

    def hits_in_parts(self, hashes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same in one or more parts of about `most` hits, since repetitive texts have very many."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        size = high - low
        part = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(at)]
        for start, end in zip(cuts, cuts[1:]):
            n = size[start:end]
            rows = np.repeat(low[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield self.owner[rows], self.place[rows], np.repeat(at[start:end], n)


def align(pattern: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """The fewest edits that turn `pattern` into a stretch of `text`, and where that stretch ends.

    The alignment starts within the first `width` characters and stays
    within as many diagonals. Cell k of a row stands for the diagonal k.
    """
    padded = np.zeros(len(pattern) + width, np.uint32)
    padded[:len(text)] = text[:len(padded)]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(pattern):
        across = row + (padded[i:i + width] != code)
        across[:-1] = np.minimum(across[:-1], row[1:] + 1)
        row = np.minimum.accumulate(across - steps) + steps
    best = int(row.argmin())
    return int(row[best]), min(best + len(pattern), len(text))


def locate(pattern: np.ndarray, text: np.ndarray, diagonal: int, slack: int) -> tuple[int, int, int]:
    """Edits, start and end of the best stretch of `text` within `slack` of `diagonal`."""
    first = max(0, diagonal - slack)
    edits, length = align(pattern, text[first:first + len(pattern) + 2 * slack + 1], 2 * slack + 1)
    end = first + length
    _, length = align(pattern[::-1], text[max(0, end - len(pattern) - slack):end][::-1], slack + 1)
    return edits, max(0, end - length), end
