"""Token ids of whole texts, encoding each distinct word once per worker.

A byte-level tokenizer never merges across the start of a space-led word,
so a text's ids are its words' ids in a row. Words repeat far more often
than texts do, and the library is called only for those not seen before.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = np.dtype("<u4")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, the same as the library gives.

    `path` is a tokenizer file whose pre-tokenizer is the usual byte-level
    one: words take the space before them, other white space stands alone.
    As a dictionary, it holds the ids of the words met so far.
    """

    # Texts in which a space or line break has white space after it are cut by CUT.
    RUN = re.compile(r"[ \n]\s")
    CUT = re.compile(r"(?<=\S)(?=\s)|(?= \S)")
    # A word: its space or line break, its letters, and the rest.
    WORD = re.compile(r"(\n?)( ?[^\W\d_]*)(.*)", re.DOTALL)

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.model = self.library.model
        self.letters = byte_letters()
        self.remembered = remembered

    def _call(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        line, head, rest = self.WORD.fullmatch(word).groups()
        if not head.lstrip(" ").isalpha():
            ids = self._call(word)
        elif line or rest:  # letters never share a token with what stands around them
            ids = (self[line] if line else b"") + self[head] + (self[rest] if rest else b"")
        else:  # one pre-token, which the library's model takes directly
            written = head.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.remembered:
            self.clear()
        found = []
        for text in texts:
            if any(s in text for s in self.special):
                found.append(self._call(text))
            else:
                if "\0" in text or self.RUN.search(text):
                    words = self.CUT.split(text)
                else:
                    words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
                found.append(b"".join(map(self.__getitem__, words)) if text else b"")
        return found


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, with the words it has met."""
    return WordEncoder(path)
