"""Near-duplicate groups by MinHash against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from matchform.llm import jaccard_join
from matchform.llm.minhash import likeness, minhash_duplicates, minima, pack


def _groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_groups_equal_brute_force_in_one_large_family_of_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(150)]
    texts: dict[int, str | None] = {}
    for i in range(250):
        own = base[:]
        for _ in range(rng.choice([3, 8, 12, 18, 25])):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        texts[i] = " ".join(own)
    texts |= {1000 + i: " ".join(rng.choice(vocabulary) for _ in range(50)) for i in range(40)}
    texts |= {2000: None, 2001: "", 2002: " \n ", 2003: "one", 2004: "ONE", 2005: texts[5], 2006: "word " * 30_000}
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, texts[7], 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bands int").repartition(3)
    got = minhash_duplicates(docs, words=2, percent=80, filter_bits=20).collect()
    expected = _groups(texts, 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    assert {r.component_id for r in got if r.doc_id is None} == {None, expected[7][1]}


def test_estimates_follow_the_similarity(spark):
    rng = np.random.default_rng(5)
    tokens = rng.integers(0, 2**63, 3000).astype(np.uint64)
    shares = [0.0, 0.5, 0.8, 1.0]
    pairs = []
    for share in shares:
        common = int(2000 * share / (1 + share))
        pairs.append(pack(minima([tokens[:1000], np.concatenate([tokens[:common], tokens[1000 : 2000 - common]])])).tolist())
    got = spark.createDataFrame(pairs, "a array<long>, b array<long>").coalesce(1).select(likeness(F.col("a"), F.col("b")).alias("p")).collect()
    assert all(abs(r.p - share) < 0.2 for r, share in zip(got, shares)) and got[-1].p == 1


def test_no_documents_give_no_groups(spark):
    assert minhash_duplicates(spark.createDataFrame([], "doc_id long, text string"), filter_bits=20).count() == 0
