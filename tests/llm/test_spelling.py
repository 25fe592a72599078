"""Spelling variants against plain comparisons of all words, on small made-up vocabularies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickframe.llm import spelling


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying them all."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, links = {}, {}
    for word, n in counts.items():
        around = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        links[word] = len(around)
        forms[word] = around[0] if around and counts[around[0]] >= 10 * n else None
    def root(word):
        return word if forms[word] is None else root(forms[word])
    return {w: (forms[w], root(w), n, links[w], forms[w] and counts[forms[w]]) for w, n in counts.items()}


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    rng = random.Random(4)
    words = {"".join(rng.choices(["an", "er", "ti", "on", "é", "ch"], k=rng.randrange(3, 6))) for _ in range(700)}
    words |= {"".join(rng.choices("ab", k=9)) for _ in range(150)}
    # Made up: a very long word and its near copy, and a chain of forms.
    words |= {"x" * 400 + "y", "x" * 401, "x" * 399 + "y"}
    counts = {w: int(10 ** rng.uniform(0.3, 4)) for w in sorted(words)}
    return counts | {"zzzzzzz": 2, "zzzzzzzz": 20, "zzzzzzzzz": 200, "zzzzzzzzzq": 2000}


@pytest.mark.parametrize("subtree", [20_000, 60, 5])
def test_variants_equal_a_comparison_of_all_words(spark, vocabulary, subtree):
    table = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table, subtree=subtree).collect()}
    assert found == plain_variants(vocabulary)


def test_pairs_one_letter_apart():
    words = ["abcd", "abd", "abxd", "abdc", "bcd", "abcde", "ab", "aaaa", "aaa", "éaaa"]
    left, right = np.triu_indices(len(words), 1)
    assert spelling.one_apart(words, left, right).tolist() == [near(words[i], words[j]) for i, j in zip(left, right)]


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Morning, MORNING! mornings×2 Été-ÉTÉ short"), (4, "morning\nsunrise")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("morning", 3)}
    assert {tuple(r) for r in spelling.count_words(docs, 9, 1).collect()} == {("mornings×", 1)}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
