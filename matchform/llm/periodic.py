"""Finds runs, stretches of words that keep repeating with one period, by online dyadic square catching.

A catcher stands on every completed block of 1, 2, 4, ... words. The catcher on a block of ``s`` words watches the words
that are appended next: whenever the latest ``s`` words equal its block at a distance of ``s`` to ``2 s - 1`` words, it has
caught a square of that period. Squares of one period merge into the run that they lie in. The catchers of one size all
do the same comparison, so a batch of texts advances them together, one size after the other; what they report for a
word depends on earlier words only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh, with_text
from matchform.llm.words import chunks, hash_words, mix, texts_of

RUNS = "array<struct<start:long,length:long,period:long>>"


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal, looked at in growing pieces."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = np.flatnonzero(a[at : min(at + step, n)] != b[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = min(at + step, n), 2 * step
    return n


def caught_squares(words: np.ndarray, bounds: np.ndarray, repeats: int):
    """First word and period of the squares that catchers report, smallest periods first.

    A run that holds its period ``repeats`` times (3 or more) reaches the first block inside it ``repeats - 1`` times, so
    a catcher waits for that many before it reports.
    """
    end = np.repeat(bounds[1:], np.diff(bounds))
    longest, size, latest = int(np.diff(bounds).max(initial=0)), 1, words
    while repeats * size <= longest:
        blocks = latest[: len(latest) // size * size].reshape(-1, size)
        block, more = np.nonzero(blocks[:-1, :1] == blocks[1:])
        first, period = block * size, size + more
        inside = first + (repeats - 2) * period + size <= end[first]
        first, period = first[inside], period[inside]
        for i in range(2, repeats - 1):
            again = latest[first] == latest[first + i * period]
            first, period = first[again], period[again]
        order = np.lexsort((first, period))
        yield from zip(first[order].tolist(), period[order].tolist())
        latest, size = mix(latest[:-size] * np.uint64(0xD6E8FEB86659FD93) + latest[size:]), 2 * size


def find_runs(words: np.ndarray, bounds: np.ndarray, repeats: int, min_words: int) -> dict[tuple[int, int], int]:
    """Smallest period of every run, by its first word and its end. ``bounds`` separate the texts in ``words``."""
    runs: dict[tuple[int, int], int] = {}
    reached, last = 0, 0
    for first, period in caught_squares(words, bounds, repeats):
        if period != last:
            reached, last = 0, period
        if first + period < reached:
            continue
        text = np.searchsorted(bounds, first, side="right")
        low, high = int(bounds[text - 1]), int(bounds[text])
        reached = first + period + _agree(words[first:high], words[first + period : high])
        start = first - _agree(words[low:first][::-1], words[low + period : first + period][::-1])
        if reached - start >= max(min_words, repeats * period):
            # A multiple of a run's period covers the same words, and comes later.
            runs.setdefault((start, reached), period)
    return runs


def collapse_runs(docs: DataFrame, text_col: str = "text", repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Cuts every run down to its first period.

    A run is a stretch of at least ``min_words`` words that repeats ``repeats`` times or more (3 at least) with its
    smallest period and that no neighbouring word continues. Words are separated by ASCII white space. Returns all rows
    and columns: a text that lost words becomes its other words joined by single spaces (``n_chars``, where present,
    follows it), other texts stay as they are. Adds ``runs`` (start, length and period in words, by start, then period),
    its name extended if taken. Null, empty and blank texts have no runs; repeated rows are treated alike.
    """

    @F.arrow_udf(f"text string, runs {RUNS}")
    def collapse(texts: pa.Array) -> pa.Array:
        texts = texts_of(texts)
        kept: list[bytes | None] = [None] * len(texts)
        found: list[list] = [[] for _ in texts]
        for a, b in chunks(texts):
            words, bounds = hash_words(texts[a:b])
            gone = np.zeros(len(words) + 1, np.int64)
            for (start, end), period in sorted(find_runs(words, bounds, repeats, min_words).items(), key=lambda r: (r[0][0], r[1])):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                found[a + text].append({"start": start - int(bounds[text]), "length": end - start, "period": period})
                gone[start + period] += 1
                gone[end] -= 1
            gone = np.cumsum(gone) > 0
            for i in range(a, b):
                if found[i]:
                    kept[i] = b" ".join([w for w, g in zip(texts[i].split(), gone[bounds[i - a] : bounds[i - a + 1]].tolist()) if not g])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(found, kind)], names=["text", "runs"])

    name = fresh(docs, "runs")
    out = docs.withColumn(name, collapse(text_col))
    return with_text(out, text_col, F.coalesce(F.col(name).text, F.col(text_col))).withColumn(name, F.col(name).runs)
