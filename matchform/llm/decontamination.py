"""Finds and removes passages of evaluation benchmarks in training documents, with one FM-index per shard of text.

A shard's index covers the stretches of its documents that use only benchmark words for at least a window's length; no
other place can hold a window. All windows are then searched backwards together through the ranks of a wavelet matrix,
and occurrences are located by stepping to the nearest sampled suffix position.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh, with_text
from matchform.llm.words import NON_ALNUM, chunks, hash_words, texts_of

#: Text under one index, in bytes, and benchmark text searched in one pass, in characters.
SHARD_BYTES = 32 << 20
BLOCK_CHARS = 8_000_000
_FOUND = "n_words:long,spans:array<struct<first:long,end:long>>,items:array<string>"
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class FMIndex:
    """Counts and locates patterns in a sequence of symbols 1, 2, ... (0 is the end mark)."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0)
        n = len(text)
        rank, span = text.astype(np.int64), 1
        while True:
            key = rank * (n + int(rank.max()) + 2)
            key[: n - span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == n - 1:
                break
            span *= 2
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % sample == 0
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(n - ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.zero = self._down(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where((symbol >> bit) & 1, zeros + ones[at], at - ones[at])
        return at

    def _extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of suffixes that start with ``symbol`` and go on like the rows from ``at`` on."""
        return self.before[symbol] + self._down(symbol, at) - self.zero[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges (first, end) of the suffixes that start with each row of ``patterns``."""
        patterns = np.where(patterns < len(self.before) - 1, patterns, 0)
        first, end = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.sampled))
        for symbol in patterns.T[::-1]:
            first, end = self._extend(symbol, first), self._extend(symbol, end)
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        out, todo, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        rows = rows.copy()
        while len(todo):
            here = self.sampled[rows]
            out[todo[here]] = self.samples[self.sample_at[rows[here]]] + steps
            todo, rows, steps = todo[~here], rows[~here], steps + 1
            symbol, at = np.zeros(len(rows), np.int64), rows
            for bit, ones, zeros in self.levels:
                one = ones[at + 1] - ones[at]
                symbol, at = symbol | (one << bit), np.where(one, zeros + ones[at], at - ones[at])
            rows = self.before[symbol] + at - self.zero[symbol]
        return out


def benchmark_windows(texts: list[bytes], size: int):
    """The benchmark's words (sorted hashes) and its distinct windows by length: symbols, with the items that hold each.

    A window is ``size`` consecutive words of an item, or all of them if it has fewer.
    """
    h, bounds = hash_words(texts, NON_ALNUM, lower=True)
    words = np.unique(h)
    symbols = np.searchsorted(words, h) + 2
    by_length: dict[int, dict[tuple, set]] = {}
    for item in range(len(texts)):
        own = symbols[bounds[item] : bounds[item + 1]].tolist()
        length = min(size, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(own[i : i + length]), set()).add(item)
    return words, [(np.array([*found]), [sorted(x) for x in found.values()]) for found in by_length.values()]


def find_windows(texts: list[bytes], words: np.ndarray, windows: list):
    """For each text its number of words, and all occurrences: text, first word, length, items."""
    h, bounds = hash_words(texts, NON_ALNUM, lower=True)
    counts = np.diff(bounds)
    if not len(words) or not len(h):
        return counts, []
    at = np.minimum(np.searchsorted(words, h), len(words) - 1)
    known = words[at] == h
    doc = np.repeat(np.arange(len(texts)), counts)
    run = np.cumsum(np.diff(known, prepend=False) | (np.diff(doc, prepend=0) > 0))
    keep = np.flatnonzero(known & (np.bincount(run)[run] >= min(w.shape[1] for w, _ in windows)))
    if not len(keep):
        return counts, []
    breaks = np.flatnonzero(np.diff(run[keep], prepend=run[keep[0]]))
    index = FMIndex(np.insert(at[keep] + 2, breaks, 1))
    origin = np.insert(keep, breaks, -1)
    found = []
    for patterns, items in windows:
        first, end = index.search(patterns)
        hits = np.maximum(end - first, 0)
        which = np.repeat(np.arange(len(patterns)), hits)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits) + first[which]
        starts = origin[index.locate(rows)]
        found += [(int(doc[s]), int(s - bounds[doc[s]]), patterns.shape[1], items[w]) for s, w in zip(starts.tolist(), which.tolist())]
    return counts, found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans (first, end) joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _searcher(shared: Broadcast):
    """A column function: what one block of the benchmark adds to the matches of the blocks before it."""

    @F.arrow_udf(f"struct<{_FOUND}>")
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        names, words, windows = shared.value
        texts, rows = texts_of(texts), []
        for a, b in chunks(texts, SHARD_BYTES):
            counts, found = find_windows(texts[a:b], words, windows)
            spans: list[list] = [[] for _ in counts]
            held: list[set] = [set() for _ in counts]
            for doc, first, length, own in found:
                spans[doc].append((first, first + length))
                held[doc].update(names[i] for i in own)
            rows += zip(counts.tolist(), spans, held)
        done = []
        for (n, spans, held), old in zip(rows, earlier.to_pylist()):
            if old:
                spans = spans + [(s["first"], s["end"]) for s in old["spans"]]
                held = held | {*old["items"]}
            done.append({"n_words": n, "spans": [{"first": s, "end": e} for s, e in merge_spans(spans)], "items": sorted(held)})
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(done, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", size: int = 10, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Cuts every benchmark passage out of the documents' texts.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A document word is hit if it lies
    in a run of ``size`` words that a benchmark item holds too (an item of fewer words counts whole). Returns all rows and
    columns with the hit stretches cut (``n_chars``, where present, follows), plus the struct column ``contamination``:
    ``n_words``, ``n_hit``, the merged ``spans`` (first word, end) and the ``items``, as sorted strings; its name is
    extended if taken. Null and empty texts have no words, and such items match nothing. Items without an id are ignored.
    A benchmark of more than ``block_chars`` characters is searched in several passes, so tasks hold a bounded part of it.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string"), F.coalesce(F.col(item_text_col), F.lit("")))
    items = items.toDF("item", "text")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    column = fresh(docs, "contamination")
    out = docs.withColumn(column, F.lit(None).cast(f"struct<{_FOUND}>"))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).collect()
        names = [r.item for r in part]
        shared = docs.sparkSession.sparkContext.broadcast((names, *benchmark_windows([r.text.encode() for r in part], size)))

        out = out.withColumn(column, _searcher(shared)(text_col, column))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, own in zip(texts_of(texts), spans.to_pylist()):
            if own:
                places = [m.span() for m in _WORD.finditer(text.lower())]
                ends = [0, *(places[s["end"] - 1][1] for s in own)]
                text = b"".join(text[a:b] for a, b in zip(ends, [*(places[s["first"]][0] for s in own), len(text)]))
            kept.append(text)
        return pa.array(kept, pa.binary()).cast(pa.string())

    hit = F.size(F.col(column).spans) > 0
    out = with_text(out, text_col, F.when(hit, cut(F.when(hit, F.col(text_col)), F.col(column).spans)).otherwise(F.col(text_col)))
    n_hit = F.aggregate(F.col(column).spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return out.withColumn(column, F.struct(F.col(column).n_words.alias("n_words"), n_hit.alias("n_hit"), F.col(column).spans.alias("spans"), F.col(column)["items"].alias("items")))
