"""The corpus operators against brute force, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm import decontamination
from marketbars.llm.bag_minhash import mix, signatures
from marketbars.llm.decontamination import Passages, find_passages
from marketbars.llm.encoding import WordEncoder
from marketbars.llm.exact_dedup import exact_copies
from marketbars.llm.language import fit, identify, piece_file
from marketbars.llm.licenses import find_notices
from marketbars.llm.near_dedup import near_copies
from marketbars.llm.packing import best_fit, pack
from marketbars.llm.token_counts import TokenCounter, token_count
from marketbars.llm.token_shards import SHARD, count_token, find_token, read_documents, write_shards
from marketbars.llm.url_rules import judge
from marketbars.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, lang string, keep_id string, group_id string, id string, body string"
ODD_TEXTS = ["", " ", "a", "a  b", "a   b", " a\n\n b", "x  \ny", "\n  x", "don't   stop", "naïve Σας İΑΣ",
             "<|endoftext|> a  <|endoftext|>b", "a<|startoftext|>b", "aaaa aaaaaaa", "1 a1b2", "a\tb\x1cc\xa0 d",
             "漢字 かな…", "'s 'll it's", "a\0 b", "word, word. ,. é, x.", "of.\nThe \r\n \r\n x", "z" * 5000]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, **columns):
    """Documents numbered from 0, with extra columns whose names clash with those of results."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], "x", None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_copies_compare_texts_even_if_digests_clash(spark):
    texts = ["a b", "a \t\nb", None, "", "c", "a b", "a  b "]
    for digest in (None, lambda text: F.lit("same")):
        found = by_id(exact_copies(table(spark, texts), **({"digest": digest} if digest else {})))
        assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
            0: (0, 3, True), 1: (0, 3, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True),
            5: (0, 3, False), 6: (6, 1, True)}
    assert exact_copies(table(spark, [])).count() == 0


def test_encoder_and_counter_agree_with_the_library():
    rng = random.Random(1)
    pieces = ["a", "B", "é", " ", "  ", "\n", "\t", ".", ",", "'s", "7", "_", "the", "Σ", "<|endoftext|>", "½"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    for name, make in (("byte_bpe_50k.json", WordEncoder), ("word_bpe_49k.json", TokenCounter)):
        want = [x.ids for x in Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]
        if make is WordEncoder:
            assert [np.frombuffer(b, "<u4").tolist() for b in make(tokenizer_path(name)).encode(texts)] == want
        else:
            assert make(tokenizer_path(name)).count(texts) == [len(x) for x in want]


def test_token_count_of_null_is_zero(spark):
    docs = table(spark, [None, "", "two words"])
    counted = docs.select("doc_id", token_count(F.col("text"), tokenizer_path("word_bpe_49k.json")).alias("n"))
    assert {r.doc_id: r.n for r in counted.collect()} == {0: 0, 1: 0, 2: 2}


@pytest.mark.parametrize("top", [1, 2, 300, 70_000])
def test_wavelet_matrix_answers_like_the_plain_sequence(top):
    ids = np.random.default_rng(top).integers(0, top, 3000)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all() and matrix[1234] == ids[1234]
    for value in {int(ids[0]), top - 1, top + 5, 1 << 20}:
        assert matrix.places(value).tolist() == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value, 100, 2100) == (ids[100:2100] == value).sum()
    assert len(WaveletMatrix.of(ids[:0]).ids()) == 0


def test_shards_give_back_every_document_in_order(spark, scratch):
    texts = [None, *ODD_TEXTS]
    path = tokenizer_path("byte_bpe_50k.json")
    write_shards(table(spark, texts).repartition(3), f"{scratch}/shards", path, shard_tokens=50)
    assert spark.read.schema(SHARD).parquet(f"{scratch}/shards").count() > 2
    found, start = by_id(read_documents(spark, f"{scratch}/shards")), 0
    for i, x in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array([*x.ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        if i == 7:
            wanted = int(ids[0])
    places = [(i, at) for i, x in enumerate(Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)) for at, n in enumerate(x.ids) if n == wanted]
    assert sorted(map(tuple, find_token(spark, f"{scratch}/shards", wanted).collect())) == places and places
    assert count_token(spark, f"{scratch}/shards", wanted).agg(F.sum("n")).first()[0] == len(places)
    assert find_token(spark, f"{scratch}/shards", 1 << 20).count() == 0
    write_shards(table(spark, []), f"{scratch}/none", path)
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_best_fit_takes_the_fullest_bin_that_has_room():
    lengths = np.sort(np.random.default_rng(3).integers(1, 101, 2000))[::-1]
    rooms, want = [], []
    for length in lengths:
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms[rooms.index(min(fits))] -= length
        else:
            rooms.append(100 - length)
        want.append(sorted(r for r in rooms if r))
    bins, offsets = best_fit(lengths, 100)
    assert sorted(r for r in 100 - np.bincount(bins, lengths).astype(int) if r) == want[-1]
    assert bins.max() + 1 == len(rooms)


def test_packing_leaves_no_gaps_and_cuts_only_long_documents(spark):
    rng = random.Random(5)
    texts = [None, "", *[sentence(rng, rng.randint(1, 90)) for _ in range(200)]]
    rows = pack(table(spark, texts), tokenizer_path("byte_bpe_50k.json"), capacity=64, group_pieces=100).toPandas()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum().tolist()[:-1]] and one.length.sum() <= 64
    for _, one in rows.sort_values("piece").groupby("doc_id"):
        assert one.piece.tolist() == list(range(len(one))) and one.length.iloc[1:].eq(64).all()
        assert one.start.tolist() == [0, *one.length.cumsum().tolist()[:-1]]
    assert rows.doc_id.nunique() == len(texts)
    assert pack(table(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_languages_are_told_apart_and_texts_without_letters_are_not(spark):
    words = {"en": "the house stands near old river where people walk and children play every summer".split(),
             "de": "das haus steht am alten fluss und die leute gehen dort mit ihren kindern spazieren".split()}
    rng = random.Random(2)
    langs = [rng.choice(["en", "de"]) for _ in range(80)]
    texts = [" ".join(rng.choices(words[x], k=12)) for x in langs]
    model = fit(table(spark, texts + [None, "lost"], lang=langs + ["en", None]), piece_file())
    odd = [None, "", "12 34 !?", "w" * 20_000, sentence(rng, 4000).replace(" ", ", ")]
    found = by_id(identify(table(spark, texts + odd), model))
    assert [found[i].lang_pred for i in range(80)] == langs
    assert [found[80 + i].lang_pred for i in range(3)] == ["und"] * 3 and found[80].score == 0
    assert len(found) == 85 and found[83].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in found.values())
    assert by_id(identify(table(spark, ["some text"]), fit(table(spark, []), piece_file())))[0].lang_pred == "und"


def test_url_rules_match_a_search_through_all_rules(spark):
    rng = random.Random(4)
    hosts = ["net", "a.net", "b.a.net", "ba.net", "a-b.net", "org", "x.org", "net.org", "a.net:80"]
    rules = list({(rng.choice(["allow", "block"]), rng.choice(hosts[:7]), rng.choice(["/", "/en/", "/en/x"])) for _ in range(12)})
    urls = [None, "", "a.net/en/", "http://", "://A.Net", *[
        f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/x?q=/', '/de#/en/'])}" for _ in range(300)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(judge(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), ranges=7), "page_id")
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [(-len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        _, verdict, rule = min(fits, default=(0, "allow", None))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(6)
    elements = mix(np.arange(80, dtype=np.uint64))
    a, b = rng.integers(0, 12, (2, 80))
    b = np.where(rng.random(80) < 0.6, a, b)
    found = signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 80), 3, 20_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02
    assert np.isinf(found[2]).all()


def bag(text, k=5):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else Counter()


def test_near_copies_are_the_components_of_similar_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", "one two", "One  two", "one three"]
    for _ in range(25):
        texts.append(sentence(rng, 120))
        for _ in range(rng.randint(0, 6)):
            words = texts[-1].split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    group = list(range(len(texts)))
    bags = [bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same, either = (bags[i] & bags[j]).total(), (bags[i] | bags[j]).total()
            if (same >= 0.8 * either) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_copies(table(spark, texts)))
    assert [found[i].group_id for i in range(len(texts))] == group
    assert [i for i, r in found.items() if r.kept] and all(r.kept == (r.group_id == i) for i, r in found.items())
    assert near_copies(table(spark, [])).count() == 0


def test_passages_are_found_with_a_few_edits_and_nowhere_else(spark):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(8)]
    edited = list(items[2].upper())
    for at in range(5, len(edited), 40):
        edited[at] = "x"
    texts = [None, "", "short", sentence(rng, 300), f"{sentence(rng)} {items[1]}", f"{''.join(edited)}. {sentence(rng)}",
             f"{items[3]}\n\n{items[4]}", items[5][:len(items[5]) // 2], sentence(rng, 5000) + items[6]]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "tiny")], "item_id long, text string")
    for block in (4_000_000, 500):
        found = find_passages(table(spark, texts), benchmark, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(4, 1), (5, 2), (6, 3), (6, 4), (8, 6)]
    assert all(texts[r.doc_id][r.start:r.end] == items[r.item_id] for r in found if r.edits == 0)
    assert find_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def fewest_edits(pattern: str, text: str) -> int:
    """The least edit distance between `pattern` and any stretch of `text`."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        before, row = row, [i]
        for j, b in enumerate(text):
            row.append(min(before[j] + (a != b), before[j + 1] + 1, row[j] + 1))
    return min(row)


@pytest.mark.parametrize("most_repeats", [0, 64])
def test_passages_equal_a_search_of_every_stretch(monkeypatch, most_repeats):
    monkeypatch.setattr(decontamination, "MOST_REPEATS", most_repeats)  # 0 takes the way of repetitive passages
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 50)
    rng = random.Random(4)
    items = ["".join(rng.choices("abc", k=rng.randint(30, 90))) for _ in range(6)]
    finder = Passages([(i, text, 1) for i, text in enumerate(items)], 5, 0.1)
    both = set()
    for _ in range(40):
        item = rng.randrange(6)
        copy = list(items[item])
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "a", "b", "cc"])
        text = "".join(rng.choices("abc", k=rng.randint(0, 60))) + "".join(copy) + "".join(rng.choices("abc", k=40))
        found = {m[0] for m in finder.find(text)}
        want = {k for k in range(6) if fewest_edits(items[k], text) <= finder.edits[k]}
        assert found == want
        both.add(item in found)
    assert both == {True, False}


def test_a_repetitive_text_takes_little_memory():
    finder = Passages([(1, "ab " * 700, 2), (2, "ab cd " * 60 + "xy", 1)], 10, 0.08)
    tracemalloc.start()
    found = finder.find("ab " * 33_000)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert {m[0] for m in found} == {1} and len(found) % 2 == 0  # the passage stands in two rows
    assert 2 * 40 <= len(found) <= 2 * 60


def test_license_notices_are_told_apart(spark):
    texts = [None, "", "A licence to kill.", "Text. Licensed under CC BY-NC 4.0.", "licensed under cc by 4.0",
             "x " * 3000 + "Licensed under the Apache\nLicense, Version 2.0. Released under the MIT License!"]
    found = sorted(find_notices(table(spark, texts)).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.license) for r in found] == [(3, "CC-BY-NC-4.0"), (4, "CC-BY-4.0"), (5, "Apache-2.0"), (5, "MIT")]
    assert texts[3][found[0].start:found[0].end] == "Licensed under CC BY-NC 4.0"


def tree_scores(texts, learned, depth):
    """The log10 probability of each text, with all grams counted in plain dictionaries."""
    rows = [[*(t or "").lower().split(), None] for t in texts]
    n = Counter(tuple(row[i:i + k]) for row, use in zip(rows, learned) if use
                for k in range(1, depth + 2) for i in range(len(row) - k + 1))
    words = {g: c for g, c in n.items() if len(g) == 1}
    total = sum(words.values())
    chance = defaultdict(lambda: 1 / (total + len(words) + 1), {g: (c + 1) / (total + len(words) + 1) for g, c in words.items()})
    after, rest = {}, {}
    for k in range(2, depth + 2):
        followers = defaultdict(list)
        for gram, count in n.items():
            if len(gram) == k and count > 1:
                followers[gram[:-1]].append(gram)
        for context, named in followers.items():
            own = {g: (n[g] - 0.5) / n[context] for g in named}
            others = [max(1 - sum(x), 1e-9) for x in (own.values(), [chance[g[1:]] for g in named])]
            gain = sum(n[g] * np.log(own[g] / chance[g[1:]]) for g in named)
            gain += max(n[context] - sum(n[g] for g in named), 0) * np.log(others[0] / others[1])
            kept = gain > 0.5 * np.log(total) * len(named)
            chance.update({g: own[g] if kept else chance[g[1:]] for g in named})
            if kept:
                after.update({g: np.log10(own[g]) for g in named})
                rest[context] = np.log10(others[0] / others[1])

    def token(row, i):
        found = np.log10(chance[(row[i],)])
        for k in range(1, min(i, depth) + 1):
            if tuple(row[i - k:i]) in rest:
                found = after.get(tuple(row[i - k:i + 1]), found + rest[tuple(row[i - k:i])])
        return found

    return [sum(token(row, i) for i in range(len(row))) for row in rows], rest
