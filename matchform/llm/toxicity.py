"""Toxicity scores from subword embeddings: every word is the mean of its character n-gram vectors, a stretch of text
the mean of its words, and a linear softmax turns that into a probability.

Vectors and softmax are trained together in NumPy on a bounded sample of labelled documents. Unseen misspellings share
most n-grams with known words. A document is as toxic as its most toxic stretch, so length does not dilute a few words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh
from matchform.llm.words import NON_ALNUM, chunks, mix, texts_of

#: Labelled documents of each class that training reads, about. A larger table is thinned by a hash of the id.
SAMPLE = 3_000
BUCKETS = 1 << 17
WIDTH = 8
STRETCH = 12
#: Words whose scores a task remembers at a time.
REMEMBERED = 400_000
_TO_BLANK = bytes(0x20 if i in NON_ALNUM else i for i in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.lower().translate(_TO_BLANK).split()


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's n-grams (3 to 6 bytes, with marks at both ends) and of the whole word, and where each word's begin."""
    joined = b"".join(b"<%b>" % w for w in words) + bytes(8)
    eight = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    counts = {n: np.maximum(sizes - n + 1, 0) for n in (3, 4, 5, 6)}
    starts = np.concatenate([[0], np.cumsum(sum(counts.values()) + 1)])
    out, place = np.empty(starts[-1], np.int64), starts[:-1].copy()
    for n, many in counts.items():
        order = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        gram = mix((eight[np.repeat(first, many) + order] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n))
        out[np.repeat(place, many) + order] = gram % np.uint64(BUCKETS)
        place += many
        if n == 3 and len(words):
            whole = np.add.reduceat(mix(gram + order.astype(np.uint64)), np.cumsum(many) - many)
    if len(words):
        out[place] = whole % np.uint64(BUCKETS)
    return out, starts


def _stretches(n: int) -> list[tuple[int, int]]:
    """Overlapping stretches of ``STRETCH`` words that cover ``n`` words."""
    return [(i, min(i + STRETCH, n)) for i in range(0, max(n - STRETCH // 2, 1), STRETCH // 2)]


@dataclass
class Model:
    """What is left of the network for scoring: each bucket's pull on the logit, and the line that calibrates documents."""

    pull: np.ndarray
    bias: float
    slope: float
    offset: float
    blank: float

    def word_pulls(self, words: list[bytes]) -> np.ndarray:
        buckets, starts = ngrams(words)
        return np.add.reduceat(self.pull[buckets], starts[:-1]) / np.diff(starts) if len(words) else np.zeros(0)

    def logit(self, pulls: np.ndarray) -> float:
        """Of a document, from its words' pulls: that of its highest stretch. Without words, a usual clean document's."""
        if not len(pulls):
            return self.blank
        total = np.concatenate([[0.0], np.cumsum(pulls)])
        first = np.arange(0, max(len(pulls) - STRETCH // 2, 1), STRETCH // 2)
        end = np.minimum(first + STRETCH, len(pulls))
        return float(np.max((total[end] - total[first]) / np.maximum(end - first, 1))) + self.bias

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.offset, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.2, seed: int = 7) -> Model:
    """Fits n-gram vectors and softmax together, with AdaGrad, on stretches of the labelled texts.

    At first every stretch carries its document's label. Later passes keep only each document's highest stretch: the one
    that makes a toxic document toxic, and the likeliest mistake in a clean one. Every fifth document is kept out of this
    and calibrates the probabilities, the rarer class counting for more.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[bytes, int] = {}
    ids = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int64) for t in texts]
    buckets, starts = ngrams([*vocabulary])
    sizes = np.diff(starts)
    spans = [(d, a, b) for d, own in enumerate(ids) if len(own) and d % 5 for a, b in _stretches(len(own))]
    doc, low, high = np.array(spans, np.int64).reshape(-1, 3).T
    vectors, step = np.zeros((BUCKETS, WIDTH), np.float32), np.full(BUCKETS, 1e-3, np.float32)
    # N-grams that training never sees keep a zero vector and so say nothing.
    out, bias, out_step = rng.normal(0, 0.5, (2, WIDTH)), np.zeros(2), 1e-3

    def highest() -> np.ndarray:
        pull = vectors @ (out[1] - out[0])
        word = np.add.reduceat(pull[buckets], starts[:-1]) / sizes
        total = np.concatenate([[0.0], np.cumsum(word[np.concatenate(ids)])])
        at = np.cumsum([0, *map(len, ids)])[doc]
        score = (total[at + high] - total[at + low]) / (high - low)
        order = np.lexsort((score, doc))
        return order[np.flatnonzero(np.diff(doc[order], append=-1))]

    for epoch in range(epochs if len(doc) else 0):
        chosen = rng.permutation(len(doc))[: 4 * len(ids)] if epoch < epochs // 3 else rng.permutation(highest())
        for lo in range(0, len(chosen), 64):
            part = chosen[lo : lo + 64]
            tokens = [ids[doc[s]][low[s] : high[s]] for s in part]
            word = np.concatenate(tokens)
            row = np.repeat(np.arange(len(part)), [len(t) for t in tokens])
            many = sizes[word]
            begin = np.cumsum(many) - many
            gram = buckets[np.arange(many.sum()) - np.repeat(begin - starts[word], many)]
            weight = np.repeat((1 / many / (high - low)[part][row]).astype(np.float32), many)
            row = np.repeat(row, many)
            first = np.searchsorted(row, np.arange(len(part)))
            hidden = np.add.reduceat(vectors[gram] * weight[:, None], first)
            logits = hidden @ out.T + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(part)), labels[doc[part]]] -= 1
            back = (p @ out).astype(np.float32)[row] * weight[:, None]
            touched, slot = np.unique(gram, return_inverse=True)
            order = np.argsort(slot, kind="stable")
            change = np.add.reduceat(back[order], np.searchsorted(slot[order], np.arange(len(touched))))
            step[touched] += (change**2).mean(1)
            vectors[touched] -= rate * change / np.sqrt(step[touched])[:, None]
            grad = p.T @ hidden
            out_step += (grad**2).mean()
            out -= rate * grad / np.sqrt(out_step)
            bias -= rate * p.mean(0)
    model = Model(vectors @ (out[1] - out[0]), float(bias[1] - bias[0]), 1.0, 0.0, 0.0)
    pulls = np.add.reduceat(model.pull[buckets], starts[:-1]) / sizes if len(vocabulary) else np.zeros(0)
    x = np.array([model.logit(pulls[own]) if len(own) else np.nan for own in ids])
    model.blank = float(np.median(clean)) if len(clean := x[(labels == 0) & ~np.isnan(x)]) else 0.0
    x, labels = np.where(np.isnan(x), model.blank, x)[::5], labels[::5]
    even = np.where(labels == 1, np.sqrt((labels == 0).sum() / max((labels == 1).sum(), 1)), 1.0)
    for _ in range(200 if len(set(labels.tolist())) == 2 else 0):
        p = model.probability(x)
        w, z = even * (p * (1 - p) + 1e-6), even * (labels - p)
        scale = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-2]])
        move = np.linalg.solve(scale, [(z * x).sum() - 1e-2 * (model.slope - 1), z.sum() - 1e-2 * model.offset])
        model.slope, model.offset = float(model.slope + np.clip(move[0], -1, 1)), float(model.offset + np.clip(move[1], -1, 1))
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """Trains on labelled documents: about ``sample`` of each class, chosen by a hash of the id.

    Labels other than 0 and 1, and rows without an id, are left out. Without both classes every score is 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    blind = Model(np.zeros(BUCKETS), 0.0, 0.0, -30.0, 0.0)
    if len(counts) < 2:
        return blind
    share = F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(share < F.when(F.col("label") == 1, sample / counts[1]).otherwise(sample / counts[0]))
    # About 2 * sample ids at most, so the texts stay where they are.
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "label")

    def learn(batches):
        texts, known = [], []
        for batch in batches:
            texts += texts_of(batch.column(0))
            known += batch.column(1).to_pylist()
        if texts:
            order = sorted(range(len(texts)), key=lambda i: (zlib.crc32(texts[i]), texts[i], known[i]))
            model = train([texts[i] for i in order], np.array([known[i] for i in order]))
            yield pa.record_batch([pa.array([x.tolist() if isinstance(x, np.ndarray) else x]) for x in vars(model).values()], names=[*vars(model)])

    # The sample is bounded, so one task can hold it; a lost executor only repeats that task.
    fitted = rows.repartition(1).mapInArrow(learn, "pull array<double>, bias double, slope double, offset double, blank double").toArrow().to_pylist()
    return Model(**fitted[0] | {"pull": np.array(fitted[0]["pull"])}) if fitted else blind


def score(docs: DataFrame, model: Model, text_col: str = "text") -> tuple[DataFrame, Column]:
    """``docs`` with each text's probability of being toxic, and that column (``toxicity``, extended if taken).

    Null and empty texts, and texts without words, get the probability of a usual clean document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = Model(*shared.value), {}
        for batch in batches:
            texts, logits = texts_of(batch), []
            for a, b in chunks(texts):
                split = [words_of(t) for t in texts[a:b]]
                if len(known) > REMEMBERED:
                    known.clear()
                new = [*(set().union(*split) - known.keys())]
                known.update(zip(new, model.word_pulls(new).tolist()))
                logits += [model.logit(np.fromiter(map(known.__getitem__, own), float, len(own))) for own in split]
            yield pa.array(model.probability(np.array(logits, float)), pa.float64())

    name = fresh(docs, "toxicity")
    return docs.withColumn(name, probability(text_col)), F.col(name)
