"""Spelling variants, fingerprints and vector codes against brute-force versions, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablecare.llm import spelling, vector_codes, winnowing


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter separates two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("index_words", [2, 1 << 14])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(3)
    counts = {"".join(rng.choice("aé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 15, 200, 3000])
              for _ in range(90)}
    rows = [(w, n) for w, n in counts.items()] + [(None, 5), ("", 5)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        forms[word] = others[0] if others and counts[others[0]] >= 10 * n else None
        assert (got[word].n_near, got[word].form) == (len(others), forms[word]), word
        assert (got[word].n, got[word].form_n) == (n, counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert set(got) == set(counts)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([("Straßen-STRASSEN straßen",), (None,), ("",), ("3 4",), ("Éclairs éclairs Éclairs",)],
                                 "text string")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"straßen": 2, "Éclairs": 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.where("text = ''"))).count() == 0


def test_winnowing_keeps_the_least_hash_of_every_window(monkeypatch):
    monkeypatch.setattr(winnowing, "STRETCH", 100)
    winnowing._powers.cache_clear()
    rng = random.Random(5)
    for text in ["", "a", "short", "a" * 400, "".join(rng.choice("abé 日") for _ in range(777))]:
        positions, hashes = winnowing.winnow(text.encode(), gram=6, window=9)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        grams = [int(winnowing.gram_hashes(points[i:i + 6], min(6, len(points)))[0])
                 for i in range(max(1, len(points) - 5))] if text else []
        want = {max(range(i, min(i + 9, len(grams))), key=lambda j: (-grams[j], j))
                for i in range(max(1, len(grams) - 8))} if text else set()
        assert positions.tolist() == sorted(want)
        assert hashes.tolist() == [grams[i] for i in sorted(want)]
    winnowing._powers.cache_clear()


def test_a_shared_passage_leaves_a_common_hash(spark):
    rng = random.Random(9)
    noise = ["".join(rng.choice("abcdefgh ") for _ in range(200)) for _ in range(4)]
    passage = noise[0][:winnowing.GRAM + winnowing.WINDOW - 1]
    rows = [(noise[1] + passage + noise[2], noise[3] + passage), (None, ""), ("", "text"), ("same", "same"),
            (noise[1], noise[2])]
    pairs = spark.createDataFrame(rows, "a string, b string")
    prints = pairs.select(winnowing.fingerprint("a").alias("a"), winnowing.fingerprint("b").alias("b"))
    got = [r[0] for r in prints.select(winnowing.likeness("a", "b")).collect()]
    assert 0 < got[0] < 1 and got[1:] == [1, 0, 1, 0]
    texts = prints.select(winnowing.as_text("a"), winnowing.as_text("b")).collect()
    assert texts[3][0] == texts[3][1] and len(texts[3][0]) == 8 and texts[1][0] == ""


def test_codes_equal_a_search_of_all_entries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"),
           (903, [float("inf")] * 8, 1, "x"), (904, [1.0], 1, "x"), (905, [1e9] * 8, None, "x"), (906, [], 2, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string")
    got = {r.vec_id: r for r in vector_codes.vector_codes(table, parts=4, entries=20, rounds=3).collect()}
    whole = np.floor(256 * vectors).astype(int).reshape(300, 4, 2)
    books = whole[:20].copy()
    for step in range(4):
        gaps = ((whole[:, None] - books) ** 2).sum(axis=3)
        nearest = gaps.argmin(axis=1)
        for part in range(4):
            for entry in range(20):
                own = whole[nearest[:, part] == entry, part]
                if len(own) and step < 3:
                    books[entry, part] = own.sum(axis=0) // len(own)
    errors = gaps.min(axis=1).sum(axis=1)
    for i in range(300):
        assert got[i].code == "".join(f"{e:02x}" for e in nearest[i])
        assert got[i].error == errors[i]
        assert got[i].label_error == sum(errors[j] for j in range(300) if j % 3 == i % 3)
    assert {i for i in got if i >= 300} == {904, 905, 906}
    assert all(got[i].code is None and got[i].error is None for i in (904, 905, 906))


def test_codes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.vector_codes(empty).count() == 0
