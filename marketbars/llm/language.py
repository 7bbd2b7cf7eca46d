"""Language of texts, from unigram models over pieces of words.

Every language has a probability for each piece of one fixed, public
vocabulary. A word's probability is summed over all ways to cut it into
such pieces, by a forward pass, so no single segmentation decides. A text
gets the language under which its words are likeliest.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.tables import read_table, written

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
STRETCHES = regex.compile(r"\p{L}{1,100}")  # words as they are learned from, the very long ones in parts
USUAL_LETTERS = 30  # words up to this length are scored together, others one by one
WORDS_AT_ONCE = 200_000  # different words that are held before their texts are scored
# Probabilities are scaled by this factor for each letter, so that long words stay within floats.
PER_LETTER = 16.0
UNSEEN_LETTER = 1e-7


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> frozenset[str]:
    """The letter pieces of a sentencepiece file, in lower case; words start with `▁`."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return frozenset(p for p in pieces if p.lstrip("▁").isalpha() or p == "▁")


def arcs(word: str, pieces, longest: int) -> Iterator[tuple[int, int, str]]:
    """The pieces within `word`, by where they end; a letter in no piece stands alone."""
    for end in range(1, len(word) + 1):
        found = False
        for start in range(max(0, end - longest), end):
            if word[start:end] in pieces:
                found = True
                yield start, end, word[start:end]
        if not found:
            yield end - 1, end, ""


class Languages:
    """Unigram models of several languages; `weights` maps a piece to its probability in each."""

    def __init__(self, names: list[str], weights: dict[str, tuple[float, ...]]):
        self.names = names
        self.longest = max(map(len, weights), default=1)
        self.scaled = {p: [x * PER_LETTER ** len(p) for x in w] for p, w in weights.items()}
        self.scaled[""] = [UNSEEN_LETTER * PER_LETTER] * len(names)
        self.chances = np.array(list(self.scaled.values()))
        self.sizes = np.array([len(p) for p in self.scaled])
        self.sizes[-1] = 1  # a letter in no piece

    @functools.cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text, by their places in `chances`."""
        found = ahocorasick.Automaton()
        for number, piece in enumerate(self.scaled):
            if piece:
                found.add_word(piece, number)
        found.make_automaton()
        return found

    def word_score(self, word: str) -> list[float]:
        """The log probability of a word in each language, over all its segmentations."""
        word = f"▁{word}"
        logs = [-len(word) * math.log(PER_LETTER)] * len(self.names)
        forward = [[1.0] * len(self.names)] + [[0.0] * len(self.names) for _ in word]
        scaled = 0
        for start, end, piece in arcs(word, self.scaled, self.longest):
            if end >= scaled + 30:  # bring long words back into the range of floats
                scaled = end - 1
                peaks = [max(column) for column in zip(*forward[max(0, end - self.longest):end])]
                logs = [x + math.log(peak) for x, peak in zip(logs, peaks)]
                for i in range(max(0, end - self.longest), end):
                    forward[i] = [x / peak for x, peak in zip(forward[i], peaks)]
            forward[end] = [t + a * p for t, a, p in zip(forward[end], forward[start], self.scaled[piece])]
        return [x + math.log(f) for x, f in zip(logs, forward[-1])]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """`word_score` of each word, a row each; the forward passes of usual words go on side by side."""
        scores = np.zeros((len(words), len(self.names)))
        lengths = np.array([len(w) for w in words], np.int64)
        for i in np.flatnonzero(lengths > USUAL_LETTERS).tolist():
            scores[i] = self.word_score(words[i])
        usual = np.flatnonzero(lengths <= USUAL_LETTERS)
        for start in range(0, len(usual), 20_000):
            some = usual[start:start + 20_000]
            scores[some] = self._side_by_side([words[i] for i in some.tolist()], lengths[some] + 1)
        return scores

    def _side_by_side(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Scores of words whose `lengths` count the mark before them."""
        count, longest = len(words), int(lengths.max())
        joined = "▁" + "▁".join(words)
        owner = np.repeat(np.arange(count), lengths)
        end = np.arange(len(joined)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
        at, piece = np.fromiter(chain.from_iterable(self.matcher.iter(joined)) if len(self.matcher) else (),
                                np.int64).reshape(-1, 2).T
        alone = np.setdiff1d(np.arange(len(joined)), at)
        at = np.concatenate([at, alone])
        piece = np.concatenate([piece, np.full(len(alone), len(self.sizes) - 1)])
        order = np.argsort(end[at] * count + owner[at], kind="stable")
        at, piece = at[order], piece[order]
        edges = np.searchsorted(end[at], np.arange(1, longest + 2))
        forward = np.zeros((longest + 1, count, len(self.names)))
        forward[0] = 1.0
        for i, (first, last) in enumerate(zip(edges, edges[1:]), 1):  # every word this long has a piece that ends here
            word, used = owner[at[first:last]], piece[first:last]
            reached = forward[i - self.sizes[used], word] * self.chances[used]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            forward[i, word[starts]] = np.add.reduceat(reached, starts)
        return np.log(forward[lengths, np.arange(count)]) - lengths[:, None] * math.log(PER_LETTER)

    def score(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """The log probability of each text in each language; None for one without a letter."""
        numbers: dict[str, int] = {}
        held: list[np.ndarray] = []

        def close() -> Iterator[np.ndarray | None]:
            scores = self.word_scores(list(numbers))
            yield from (scores[rows].sum(axis=0) if len(rows) else None for rows in held)

        for text in texts:
            words = LETTERS.findall((text or "").lower())
            held.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
            if len(numbers) > WORDS_AT_ONCE:
                yield from close()
                numbers, held = {}, []
        yield from close()


@functools.lru_cache(maxsize=1)
def languages(shared: Broadcast) -> Languages:
    """One model for all tasks of a worker."""
    return Languages(*shared.value)


def expected_pieces(word: str, model: Languages, language: int) -> Iterator[tuple[str, float]]:
    """How often each piece is used in `word`, averaged over its segmentations."""
    word = f"▁{word}"
    found = [(a, b, p, model.scaled[p][language]) for a, b, p in arcs(word, model.scaled, model.longest)]
    forward, backward = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
    for a, b, _, weight in found:
        forward[b] += forward[a] * weight
    for a, b, _, weight in reversed(found):
        backward[a] += weight * backward[b]
    for a, b, piece, weight in found:
        if piece:
            yield piece, forward[a] * weight * backward[b] / forward[-1]


def fit(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", per_language: int = 300, rounds: int = 2, smoothing: float = 0.05) -> Languages:
    """Learn piece probabilities by expectation maximisation on labelled texts.

    About `per_language` texts of each language are used, chosen by a hash
    of their ids, or all if there are fewer. Rows without text or language
    are left out. Without any labelled text, the model has no language.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))  # one row for each language
    # Hashes of ids lie evenly between -1 and 1 when scaled; this share of them gives `per_language` texts.
    chosen = F.xxhash64("id") / 2.0 ** 63 < 2 * per_language / F.col("texts") - 1
    sample = written(labelled.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text"), "language-sample")
    names = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    pieces = vocabulary(vocabulary_path)
    model = Languages(names, {p: (1 / len(pieces),) * len(names) for p in pieces})

    for _ in range(rounds if names else 0):
        def count(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            totals: dict[tuple[str, str], float] = defaultdict(float)
            for batch in batches:
                for lang, texts in batch.groupby("lang")["text"]:
                    words = Counter(w for text in texts for w in STRETCHES.findall(text.lower()))
                    for word, n in words.items():
                        for piece, share in expected_pieces(word, model, model.names.index(lang)):
                            totals[lang, piece] += n * share
            yield pd.DataFrame([(*k, v) for k, v in totals.items()], columns=["lang", "piece", "n"])

        # At most one row for each language and piece of the vocabulary.
        found = sample.mapInPandas(count, "lang string, piece string, n double").groupBy(
            "lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        table = found.pivot(index="piece", columns="lang", values="n").reindex(
            index=sorted(pieces), columns=names).fillna(0.0) + smoothing
        table /= table.sum()
        model = Languages(names, dict(zip(table.index, map(tuple, table.to_numpy().tolist()))))
    return model


def identify(docs: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the probability of that language among those learned.

    Texts that are null or have no letter get `und` and 0. Whole texts are
    read, however long. Existing columns of these names are replaced.
    """
    names, weights = model.names, {p: tuple(x / PER_LETTER ** len(p) for x in w)
                                   for p, w in model.scaled.items() if p}
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))  # vocabulary x languages

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = languages(shared)
        for texts in batches:
            rows = []
            for scores in known.score(texts) if known.names else [None] * len(texts):
                if scores is None:
                    rows.append((UNKNOWN, 0.0))
                else:
                    best = int(scores.argmax())
                    rows.append((known.names[best], float(1 / np.exp(scores - scores[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    found = docs.withColumn("_language", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"),
                              "score": F.col("_language.score")}).drop("_language")


def piece_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), piece_file(tokenizer_dir))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
