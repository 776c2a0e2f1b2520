"""Periodic runs against a direct search, on texts made up for the test."""

from __future__ import annotations

import random

from matchform.llm.periodic import collapse_runs


def _runs(words: list[str], repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, repeats * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_a_direct_search(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab"[: rng.randint(1, 2)]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    part = [f"w{i}" for i in range(37)]
    texts += ["start " + " ".join(part * 5) + " w0 w1\nend", "x " * 40_000, " ".join(f"w{i}" for i in range(3000)), None, "", " \t\n", "one", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, len(t or ""), 7, t) for t in texts], "text string, n_chars int, runs int, original string").repartition(3)
    for repeats, min_words in ((4, 6), (3, 1)):
        got = collapse_runs(docs, repeats=repeats, min_words=min_words).collect()
        assert len(got) == len(texts)
        for r in got:
            words = (r.original or "").split()
            runs = _runs(words, repeats, min_words)
            dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
            assert [tuple(x) for x in r.runs_] == runs and r.runs == 7
            assert r.text == (" ".join(w for i, w in enumerate(words) if i not in dropped) if runs else r.original)


def test_no_documents_give_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
