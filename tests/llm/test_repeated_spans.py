"""Repeated passages against a search for every window.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from marketbars.llm.repeated_spans import Contexts, documents_without_repeats, remove_repeats, same_windows
from marketbars.llm.tables import read_table


def brute(docs, length):
    texts = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(hash(t[p:p + length]) for _, t in texts for p in range(len(t) - length + 1))
    rows = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if count[hash(t[p:p + length])] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(1 for part in bytes(gone).split(b"\0") if part)
        rows.append((doc_id, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def made_up_texts(rng):
    def words(n):
        return "".join(rng.choices("abcdé ", k=n))

    passage, whole = words(60), words(300)
    near = [whole[:p] + "X" + whole[p + 1:] for p in rng.sample(range(300), 12)]
    shared = [words(rng.randint(0, 90)) + passage[rng.randint(0, 30):rng.randint(40, 60)] + words(rng.randint(0, 90))
              for _ in range(60)]
    return [None, "", "short", "z" * 500, "ab" * 200, whole, whole, *near, *shared, passage + words(9) + passage,
            *(words(200) for _ in range(20))]


@pytest.mark.parametrize("chunk_windows, group_contexts", [(60, 3), (60, 10_000), (400_000, 10_000)])
@pytest.mark.parametrize("length, lead", [(40, 12), (41, 30)])
def test_every_repeated_window_is_removed_and_no_other(spark, length, lead, chunk_windows, group_contexts):
    texts = made_up_texts(random.Random(length))
    docs = [(None if i == 9 else i // 2 if i > 40 else i, t, 0) for i, t in enumerate(texts)]  # some ids repeat
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_bytes int").repartition(4)
    got = remove_repeats(frame, length, lead, chunk_windows=chunk_windows, group_contexts=group_contexts)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute([d[:2] for d in docs], length), key=str)
    assert remove_repeats(frame.limit(0), length, lead).isEmpty()


def test_equal_windows_have_equal_anchors():
    rng = random.Random(3)
    inner = bytes(rng.choices(b"ab", k=100))
    for _ in range(50):
        found = []
        for text in (bytes(rng.choices(b"ab", k=rng.randint(0, 50))) + inner + bytes(rng.choices(b"ab", k=30)) for _ in "12"):
            c, start = Contexts(text, 60, 20), text.index(inner)
            anchor = np.repeat(c.at, c.last - c.first + 1)
            found.append((anchor[start:start + 41] - start).tolist())
        assert found[0] == found[1]


def test_windows_are_compared_within_their_group():
    data = np.frombuffer(b"abcdefghijXabcdefghijYabcdefghij", np.uint8)
    same = same_windows(data, np.array([0, 11, 22, 1, 12]), np.array([5, 5, 6, 5, 5]), 9)
    assert same[0] == same[1] >= 0 and same[3] == same[4] >= 0 and same[0] != same[3] and same[2] == -1


def test_every_document_is_searched(spark, odd_dir):
    docs = list(map(tuple, read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()))
    got = documents_without_repeats(spark, odd_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute(docs, 400), key=str)
