"""Token counts under a byte-pair vocabulary, by merging many words at once.

Texts are cut at spaces; each distinct piece is counted once per worker.
Pieces are normalised and cut into pre-tokens by the tokenizer file's own
rules. The pre-tokens then lie one after the other in flat numpy arrays,
and every step applies to each of them its lowest-ranked pair, at all its
places, until no pair is left. The surviving symbols are the tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm.tables import read_table

NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Counts the tokens of pre-tokens; `end` marks a pre-token's last symbol."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], end: str):
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.ranks = order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[order]
        self.inner = {s: i for s, i in vocabulary.items() if len(s) == 1}
        self.last = {s[0]: i for s, i in vocabulary.items() if len(s) == 1 + len(end) and s.endswith(end)}

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word."""
        out = np.zeros(len(words), np.int64)
        symbols = np.array([i for w in words for i in
                            (*map(self.inner.__getitem__, w[:-1]), self.last[w[-1]])], np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            rank, at = self._ranks(symbols, word)
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            done = lowest == NO_RANK
            out[word[starts]] = np.where(done[starts], lengths, 0)
            hits = np.flatnonzero((rank == lowest) & ~done)
            # In a run such as "aaaa" the pairs overlap: merge the first, third, ...
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            left = ~done
            left[hits + 1] = False
            symbols, word = symbols[left], word[left]
        return out

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place, the rank of the pair that starts there, and where its merge is listed."""
        pair = np.full(len(symbols), -1, np.int64)
        inside = np.flatnonzero(word[:-1] == word[1:])
        pair[inside] = (symbols[inside] << 32) | symbols[inside + 1]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK), at


class TokenCounter:
    """Counts tokens as the tokenizer file's library does, without added special tokens."""

    def __init__(self, path: str, remembered: int = 2_000_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.merger = PairMerger([tuple(m) for m in model["merges"]], model["vocab"],
                                 model["end_of_word_suffix"])
        rules = Tokenizer.from_file(path)
        self.normalise = rules.normalizer.normalize_str
        self.cut = rules.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        self.remembered = remembered
        self.known: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        words, owner, extra = [], [], np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            if piece.isascii() and piece.isalpha():
                words.append(piece.lower())
                owner.append(i)
                continue
            parts = self.special.split(piece)
            extra[i] = len(parts) - 1
            for part in parts:
                for word, _ in self.cut(self.normalise(part)):
                    words.append(word)
                    owner.append(i)
        if words:
            extra += np.bincount(owner, self.merger.counts(words), len(pieces)).astype(np.int64)
        self.known.update(zip(pieces, extra.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > self.remembered:
            self.known.clear()
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*cut).difference(self.known))
        for i in range(0, len(new), 50_000):
            self._learn(new[i:i + 50_000])
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for all tasks of a worker, with the words it has met."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of `text` under the file at `tokenizer_path`; 0 if it is null.

    The file must be a byte-level BPE with an end-of-word suffix, at the
    same path on every executor. Texts are counted whole, however long.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.fillna("").tolist()
            yield pd.Series([n for i in range(0, len(values), 500)
                             for n in counter(tokenizer_path).count(values[i:i + 500])], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
