"""Large groups of edited copies, long words and signs that are no letters.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm.language import Languages, fit, identify, piece_file
from marketbars.llm.near_dedup import near_copies, pairs_between_groups, rare_shingles, word_hashes


@pytest.mark.parametrize("copies", [50, 200, 1500])
def test_copies_that_resemble_only_their_original_are_found(spark, copies):
    rng = random.Random(copies)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = []
    for _ in range(copies):
        edited = list(words)
        for at in rng.sample(range(3, 397, 6), 7):  # 7 changed words of 400: 0.84 to the original, 0.7 to each other
            edited[at] = "".join(rng.choices("xyz", k=8))
        texts.append(" ".join(edited))
    texts.insert(copies // 2, " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    groups = [r["group_id"] for r in near_copies(docs).collect()]
    assert len(groups) == copies + 1
    assert groups.count(0) >= 0.99 * len(groups)


def test_links_among_many_documents_that_almost_match_are_found(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = []
    for _ in range(150):  # 0.816 to the other of the pair, which shares two edits, and about 0.75 to all others
        places = rng.sample(range(3, 397, 6), 10)
        both = list(words)
        for at in places[:2]:
            both[at] = "".join(rng.choices("xyz", k=8))
        for own in (places[2:6], places[6:]):
            edited = list(both)
            for at in own:
                edited[at] = "".join(rng.choices("xyz", k=8))
            texts.append(" ".join(edited))

    def bag(text: str) -> set:
        found = text.split()
        return set(zip(*(found[k:] for k in range(5))))

    bags, roots = [bag(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(bags):
        for j in range(i):
            if len(one & bags[j]) >= 0.8 * len(one | bags[j]):
                old, new = max(roots[i], roots[j]), min(roots[i], roots[j])
                roots = [new if r == old else r for r in roots]
    assert len(set(roots)) > 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r["doc_id"]: r["group_id"] for r in near_copies(docs).collect()} == dict(enumerate(roots))


def test_copies_at_the_threshold_are_found_however_few_signature_parts_they_share(spark):
    starts = [36335, 61883, 69121, 72796, 79195, 80478, 83769]  # in each pair, 5 parts in a row never agree
    texts = [" ".join(map(str, range(start, start + size))) for start in starts for size in (12, 14)]  # 8 of 10 shingles
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_copies(docs).collect()} == {i: i // 2 * 2 for i in range(14)}


def test_repeated_shingles_count_as_often_as_both_texts_have_them(spark):
    docs = spark.createDataFrame([(0, "a " * 104), (1, "a " * 84), (2, "a " * 67)], "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_copies(docs).collect()} == {0: 0, 1: 0, 2: 2}  # 80 and 63 of 100 and 80


def test_documents_that_only_resemble_a_large_group_are_not_compared_with_all_of_it(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]

    def edited(changes: int) -> str:
        found = list(words)
        for at in rng.sample(range(3, 197, 6), changes):
            found[at] = f"{found[at]}-{rng.randrange(12)}"  # others have the same edits, but not all of them
        return " ".join(found)

    rows = [(i, 0, edited(2)) for i in range(200)] + [(i, i, edited(8)) for i in range(200, 300)]
    rows += [(300, 300, rows[250][2] + " end"), (301, 301, rows[7][2] + " end")]  # similar to one of another group
    docs = spark.createDataFrame(rows, "id long, root long, text string").select(
        "id", "root", word_hashes(F.col("text"), 5).alias("words"))
    pairs = {(r["a"], r["b"]) for r in pairs_between_groups(rare_shingles(docs, 0.8, 5), 0.8).collect()}
    assert {(300, 250), (301, 7)} <= pairs
    assert len(pairs) < 2000  # of 20,000 with the large group alone


def test_long_words_are_scored_whole():
    model = Languages(["x", "y"], {"a": (0.5, 0.1), "ab": (0.1, 0.2), "b": (0.2, 0.3), "▁": (0.2, 0.4)})
    for word in ("ab", "ab" * 45, "ba" * 300, "a" * 20_000):
        for language, p in enumerate(({"a": .5, "ab": .1, "b": .2}, {"a": .1, "ab": .2, "b": .3})):
            before, now, log = 0.0, (0.2, 0.4)[language], 0.0
            for i, letter in enumerate(word):  # the same sum, brought back to 1 at every letter
                total = now * p[letter] + (before * p["ab"] if i and word[i - 1:i + 1] == "ab" else 0.0)
                before, now, log = now / total, 1.0, log + math.log(total)
            assert np.isclose(model.word_score(word)[language], log)


def test_words_scored_together_equal_words_scored_alone():
    model = Languages(["x", "y"], {"a": (0.5, 0.1), "ab": (0.1, 0.2), "▁b": (0.2, 0.3), "▁": (0.2, 0.4)})
    words = ["a", "b", "ab", "cab", "漢字", "abc" * 10, "abc" * 11, "c" * 30, "ba" * 400]
    alone = np.array([model.word_score(w) for w in words])
    assert np.allclose(model.word_scores(words), alone)
    texts = [None, "", "1 ½", "ab, AB!", " ".join(words)]
    found = list(model.score(texts))
    assert found[:3] == [None] * 3
    assert np.allclose(found[3], 2 * alone[2]) and np.allclose(found[4], alone.sum(axis=0))
    assert list(model.score([])) == []


def test_only_letters_have_a_language(spark):
    rows = [(i, "the cat and the dog " * 9, "en") for i in range(20)] + [(50, "½ ²³ ① 12 _", None), (51, "漢" * 300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify(docs, fit(docs, piece_file())).collect()}
    assert found[50] == "und" and found[51] == "en" and found[0] == "en"
