"""A quality classifier without hand labels: heuristic labellers vote, expectation-maximisation learns how far to trust
each, and the resulting labels train a hashed linear scorer.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh
from matchform.llm.words import mix, texts_of

#: Distinct texts that train the scorer, at most about, chosen by a hash of the text. The labellers are weighed on all documents.
SAMPLE = 20_000
BUCKETS = 1 << 16
#: The share of good texts that one labeller may object to. It keeps "good" the class without objections.
FALSE_ALARMS = 0.001
#: Words whose shapes a task remembers at a time.
REMEMBERED = 300_000
_DIGITS, _UPPER, _LOWER = b"0123456789", bytes(range(65, 91)), bytes(range(97, 123))
_SHAPE = bytes.maketrans(_DIGITS + _UPPER + _LOWER + bytes(range(128, 256)), b"0" * 10 + b"A" * 26 + b"a" * 154)
_RUNS = re.compile(rb"(.)\1+", re.S)


def votes(text: bytes) -> list[int]:
    """One vote for each labeller: 1 for good text, 0 for bad, -1 for no opinion."""
    words = text.split()
    n = len(words)
    if not n:
        return [0] * 6
    size = sum(map(len, words))
    letters = len(text) - len(text.translate(None, _UPPER + _LOWER + bytes(range(128, 256))))
    capitals = len(text) - len(text.translate(None, _UPPER))
    marks = size - letters
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    distinct = len({*words})
    lines = [x for x in text.split(b"\n") if x.strip()]
    bare = sum(not w[:1].isalnum() and w[0] < 128 for w in words)
    return [
        0 if marks > 0.2 * size else 1 if marks < 0.08 * size else -1,
        0 if capitals > 0.4 * letters else 1 if capitals < 0.15 * letters else -1,
        0 if repeats > 0.2 * n else 1 if repeats < 0.05 * n else -1,
        -1 if n < 50 else 0 if distinct < 0.15 * n else 1 if distinct > 0.3 * n else -1,
        0 if bare > 0.2 * n else 1 if bare < 0.05 * n else -1,
        -1 if len(lines) < 4 else 0 if len({*lines}) < 0.6 * len(lines) else 1 if len({*lines}) > 0.9 * len(lines) else -1,
    ]


def weigh(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good text for each pattern of votes, from all patterns and how many documents show each.

    It starts from the view that text is good unless some labeller objects. Expectation: how likely a pattern is good, given the labellers' hit rates. Maximisation: the rates, given that.
    """
    good = np.where((patterns == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        logit = np.log((counts @ good + 1) / (counts @ (1 - good) + 1)) * np.ones(len(patterns))
        for vote in (0, 1):
            cast = patterns == vote
            voted = patterns >= 0
            for_good = ((counts * good) @ cast + 1) / ((counts * good) @ voted + 2)
            for_good = np.minimum(for_good, FALSE_ALARMS) if vote == 0 else np.maximum(for_good, 1 - FALSE_ALARMS)
            for_bad = ((counts * (1 - good)) @ cast + 1) / ((counts * (1 - good)) @ voted + 2)
            logit += cast @ np.log(for_good / for_bad)
        good = 1 / (1 + np.exp(-np.clip(logit, -20, 20)))
    return good


def features(text: bytes, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text: shapes of its words (letters to a, A or 0), alone and in pairs, and repeated words.

    ``known`` remembers the shapes of words between calls.
    """
    words = text.split()
    if len(known) > REMEMBERED:
        known.clear()
    for word in [w for w in {*words} if w not in known]:
        known[word] = zlib.crc32(_RUNS.sub(rb"\1", word.translate(_SHAPE)))
    shapes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    hashes = np.concatenate([shapes, shapes[:-1] * np.uint64(0x9E3779B97F4A7C15) + shapes[1:], np.zeros(repeats, np.uint64)])
    at, counts = np.unique(mix(hashes) % np.uint64(BUCKETS), return_counts=True)
    return at.astype(np.int64), counts / max(len(words), 1)


def train(texts: list[bytes], good: np.ndarray, epochs: int = 15, rate: float = 0.5) -> np.ndarray:
    """Weights of the linear scorer (the last one is the bias), fitted to probabilities by AdaGrad."""
    known: dict[bytes, int] = {}
    rows = [features(t, known) for t in texts]
    weights, step = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            at, x = rows[i]
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ x + weights[-1], -30, 30))) - good[i]
            step[at] += (error * x) ** 2
            weights[at] -= rate * error * x / np.sqrt(step[at])
            step[-1] += error**2
            weights[-1] -= rate * error / np.sqrt(step[-1])
    return weights


def score_quality(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> tuple[DataFrame, Column]:
    """``docs`` with each text's probability of being good text, and that column (``quality``, extended if taken).

    Null, empty and blank texts score 0. Repeated rows score alike. At most about ``sample`` distinct texts train the scorer.
    """

    @F.arrow_udf("array<int>")
    def vote(column: pa.Array) -> pa.Array:
        return pa.array([votes(t) for t in texts_of(column)], pa.list_(pa.int32()))

    voted = docs.select(text_col, vote(text_col).alias("votes"))
    # Equal texts get equal votes, so the patterns' distinct texts add up to those of the corpus.
    patterns = voted.groupBy("votes").agg(F.count("*").alias("count"), F.approx_count_distinct(text_col).alias("texts")).collect()
    counts = np.array([p["count"] for p in patterns], float)
    weights = np.zeros(BUCKETS + 1)
    if patterns:
        table = np.array([p["votes"] for p in patterns])
        good = dict(zip(map(tuple, table.tolist()), weigh(table, counts).tolist()))
        share = F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) / (1 << 20)
        rows = docs.where((share < sample / max(sum(p["texts"] for p in patterns), 1)) & F.col(text_col).isNotNull()).select(text_col).distinct().toArrow()
        texts = sorted(texts_of(rows[0]))
        weights = train(texts, np.array([good.get(tuple(votes(t)), 0.5) for t in texts]))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        weights, out, known = shared.value, [], {}
        for text in texts_of(column):
            at, x = features(text, known)
            out.append(1 / (1 + np.exp(-np.clip(weights[at] @ x + weights[-1], -30, 30))) if text.strip() else 0.0)
        return pa.array(out, pa.float64())

    name = fresh(docs, "quality")
    return docs.withColumn(name, score(text_col)), F.col(name)
