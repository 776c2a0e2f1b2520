"""Spelling groups against a comparison of all words with each other, on words made up for the test."""

from __future__ import annotations

import random

import pytest

from matchform.llm import spelling
from matchform.llm.spelling import group_spellings, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [spelling.BLOCK, 25])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "_LEAF", 20)
    rng = random.Random(4)
    counts = {"".join(rng.choice("abcé") for _ in range(rng.randint(3, 7))): rng.choice([5, 6, 30, 31, 200, 1500]) for _ in range(500)}
    counts |= {"y" * 40: 5, "y" * 41: 60, "y" * 20 + "z" + "y" * 20: 400, "y" * 39 + "zz": 5, "q" * 300: 9}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = group_spellings(spark.createDataFrame([*counts.items()], "word string, n long").repartition(3)).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_are_counted_over_all_texts(spark):
    texts = ["Éclair éclair ECLAIRS eclairs", "eclairs,eclairs;short", None, "", "naïvely2naïvely " * 2, "x" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    assert {tuple(r) for r in word_counts(docs, min_count=2).collect()} == {("eclairs", 4), ("naïvely", 4)}
    assert group_spellings(word_counts(docs.where("false"))).count() == 0
