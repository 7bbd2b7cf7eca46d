"""Ranked search and token alignment against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketbars.llm.alignment import align_tokens, common_ends, document_alignments
from marketbars.llm.encoding import byte_letters
from marketbars.llm.ranked_search import documents_for_benchmark, search
from marketbars.llm.tables import read_table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "...", "a", "A b", "é É ß", "漢字 かな a", "a" * 3000, "a b " * 4000, "x\x85y \xa0z", "<s> a <|endoftext|>",
       "a\n\n  b\tc", "▁a ▁", "<0x41>", "\0 a", "😀 a", "don't"]


def found_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_search(docs, items, top):
    counts = {i: Counter(found_terms(t)) for i, t in docs}
    sizes = {i: c.total() for i, c in counts.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(found_terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for doc, c in counts.items():
            m = 50 + 50 * sizes[doc] * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_chars", [10, 4_000_000])
def test_search_equals_scoring_every_document(spark, block_chars):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("a b c d e f g h i j".split(), k=rng.choice([1, 2, 3, 30]))) for _ in range(300)]
    docs = [(i * 3, t) for i, t in enumerate(texts * 2)]  # every text twice
    items = [(1, "a"), (2, "B c, c"), (3, None), (4, "none of them"), (5, "é 漢字"), (2, "j"), (7, "d e f g h i j a b c")]
    frames = (spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, item_id int"),
              spark.createDataFrame(items, "item_id long, text string"))
    got = search(*frames, top=7, block_chars=block_chars)
    assert sorted(map(tuple, got.collect())) == brute_search(docs, items, 7)
    assert search(frames[0].limit(0), frames[1]).isEmpty() and search(frames[0], frames[1].limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_benchmark_search_covers_the_whole_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs, items = (list(map(tuple, read_table(spark, data_dir, t).select(k, "text").collect()))
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted(map(tuple, documents_for_benchmark(spark, data_dir).collect()), key=str)
    assert got == sorted(brute_search(docs, items, 50), key=str)


def test_common_ends_are_the_shared_values():
    rng = np.random.default_rng(1)
    for share in (0.02, 0.5, 1.0):
        for size in (1, 2, 3, 500):
            a, b = (np.union1d(np.flatnonzero(rng.random(size) < share), [size]) for _ in range(2))
            assert a[common_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()
    assert len(common_ends(np.zeros(0), np.zeros(0))) == 0


def brute_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: i for i, c in byte_letters().items()}

    def piece_bytes(piece):
        m = re.fullmatch("<0x(..)>", piece)
        return bytes([int(m[1], 16)]) if m else piece.replace("▁", " ").encode()

    rows, pairs = [], Counter()
    for text in texts:
        x = a.encode(f" {text or ''}", add_special_tokens=False).ids
        y = b.encode(text or "")
        xs, ys = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in x], [piece_bytes(b.id_to_piece(i)) for i in y]
        if not text or not b"".join(xs) == b"".join(ys) == f" {text}".encode():
            rows.append((0, 0, [], []))
            continue
        x_ends, y_ends = ([len(b"".join(t[:i + 1])) for i in range(len(t))] for t in (xs, ys))
        links = [(p, q) for p, e in zip(x, x_ends) for q, g in zip(y, y_ends) if e == g]
        pairs.update(links)
        cuts, groups = [0, *sorted({*x_ends} & {*y_ends})], []
        for low, high in zip(cuts, cuts[1:]):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= high)
                                   for ids, ends in ((x, x_ends), (y, y_ends))))
        rows.append((len(x), len(y), groups, links))
    best = Counter()
    for (_, q), n in pairs.items():
        best[q] = max(best[q], n)
    return [(n, m, len(groups), len(links), sum(pairs[link] == best[link[1]] for link in links),
             sum(pairs[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n, m, groups, links in rows]


def test_alignment_equals_comparing_every_token(spark):
    rng = random.Random(2)
    texts = [t and t[:600] for t in ODD] + ["".join(rng.choices("abc éß漢😀  \n.'1", k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i % 210, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want = [(i % 210, *row) for i, row in enumerate(brute_alignment(texts))]
    for block_links in (50, 2_000_000):
        got = align_tokens(docs.repartition(3), *paths, block_links=block_links)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert align_tokens(docs.limit(0), *paths).isEmpty()


def test_every_document_is_aligned(spark, odd_dir):
    docs = list(map(tuple, read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()))
    short = {i for i, t in docs if len(t or "") < 5000}
    got = {r["doc_id"]: tuple(r)[1:5] for r in document_alignments(spark, odd_dir).collect()}
    want = dict(zip([i for i, _ in docs if i in short], brute_alignment([t for i, t in docs if i in short])))
    assert len(got) == len(docs) and {i: got[i] for i in short} == {i: w[:4] for i, w in want.items()}
