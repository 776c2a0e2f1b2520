"""Finds license notices in documents by an exact set-similarity join of text blocks with notice templates.

Template words are ordered by how rare they are in the whole corpus. A block that holds enough of a template must hold
one of its rarest words (prefix filter); only texts with such a word are compared, block by block in one pass. Templates are a short list that every task holds; documents are read where they lie.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh
from matchform.llm.words import NON_ALNUM, chunks, hash_words, texts_of

#: Phrases that name a license wherever their words stand one after the other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Usual notices, found also when a few words are changed, missing or added; but words in braces, which name the license
#: and its version, must stand in the block one after the other.
NOTICES = {
    "released under the {mit} license": "mit",
    "released under the {bsd} license": "bsd",
    "licensed under the {apache} license version {2} 0": "apache-2",
    "licensed under {cc by nc} 4 0": "cc-by-nc",
    "licensed under {cc by 4 0}": "cc-by",
    "licensed under {cc by sa 4 0}": "cc-by-sa",
    "this work is licensed under the {gnu general public license} {version 2}": "gpl-2",
    "this work is licensed under the {gnu general public license} {version 3}": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the {mozilla public license} v {2 0}": "mpl-2",
    "this work is licensed under a {creative commons attribution 4 0} international license": "cc-by",
    "this work is licensed under a {creative commons attribution sharealike 4 0} international license": "cc-by-sa",
}
#: Whole license texts (``license_texts/<label>.txt``) and their titles. The texts of MIT and BSD do not name themselves.
TITLES = {
    "mit": "", "bsd": "", "apache-2": "{apache license version 2 0}", "mpl-2": "{mozilla public license version 2 0}", "cc0": "{cc0 1 0 universal}",
    "gpl-2": "{gnu general public license version 2 june 1991}", "gpl-3": "{gnu general public license version 3}",
    "lgpl-2.1": "{gnu lesser general public license version 2 1}", "lgpl-3": "{gnu lesser general public license version 3}",
}
NOTICES |= {f"{title} {(Path(__file__).parent / 'license_texts' / f'{label}.txt').read_text()}": label for label, title in TITLES.items()}


def _hashes(template: str) -> np.ndarray:
    return hash_words([template.encode()], NON_ALNUM, lower=True)[0]


def runs(found: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Where the numbers of ``sequence`` stand one after the other in ``found``, looked up by the smallest of them."""
    rarest = int(np.argmin(sequence))
    starts = np.flatnonzero(found == sequence[rarest]) - rarest
    starts = starts[(starts >= 0) & (starts + len(sequence) <= len(found))]
    return starts[(found[starts[:, None] + np.arange(len(sequence))] == sequence).all(1)]


def most_held(found: np.ndarray, member: np.ndarray, reach: int, named: list[np.ndarray]) -> int:
    """The most distinct template words in a block of ``reach`` words that holds every sequence in ``named``; 0 without one.

    ``member`` tells for each word number whether it is in the template. The blocks of a text are counted in one pass.
    """
    last = max(len(found) - reach, 0)

    def blocks(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each block start, how many of the ranges ``first`` to ``end`` it lies in."""
        size = len(found) + 2
        return np.cumsum(np.bincount(np.maximum(first, 0), minlength=size) - np.bincount(end + 1, minlength=size))[: last + 1]

    at = np.flatnonzero(member[found])
    order = np.argsort(found[at], kind="stable")
    before = np.full(len(at), -1)
    again = np.flatnonzero(np.diff(found[at][order]) == 0)
    before[order[again + 1]] = at[order[again]]
    # A word counts in the blocks that hold it and not the same word before it.
    held = blocks(np.maximum(before + 1, at - reach + 1), at)
    for sequence in named:
        starts = runs(found, sequence)
        held = np.where(blocks(starts + len(sequence) - reach, starts) > 0, held, 0)
    return int(held.max())


def word_counts(docs: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted hashes) occurs in all texts."""

    def count(batches):
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            texts = texts_of(batch.column(0))
            for a, b in chunks(texts):
                h = hash_words(texts[a:b], NON_ALNUM, lower=True)[0]
                at = np.minimum(np.searchsorted(words, h), len(words) - 1)
                total += np.bincount(at[words[at] == h], minlength=len(words))
        yield pa.record_batch([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    out = np.zeros(len(words), np.int64)
    for row in docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Adds the struct column ``licenses`` (name extended if taken) to all rows and columns.

    ``phrase_starts``: word positions, from 0, where a phrase's words stand in sequence; ``phrase_labels``: their labels;
    ``labels``: these and the labels of notices of which a block no longer than notice / ``threshold`` words holds at least
    the share ``threshold`` of the distinct words, and all words in braces in sequence; ``score``: the largest share found, 1 for a phrase, 0 where nothing
    reaches the threshold. Labels are distinct and sorted. Null and empty texts have no words and no labels.
    """
    words = np.unique(np.concatenate([_hashes(t) for t in [*phrases, *notices]]))
    counts = word_counts(docs, text_col, words)
    # Word numbers from rarest to most common.
    order = np.lexsort((words, counts))
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))

    def numbers(template: str) -> np.ndarray:
        return number[np.searchsorted(words, _hashes(template))]

    sequences = [(numbers(t), label) for t, label in phrases.items()]
    templates = []
    for t, label in notices.items():
        tokens = np.unique(numbers(t))
        need = math.ceil(threshold * len(tokens))
        # The last place is for words of no template, which have number -1.
        rare, member = np.zeros((2, len(words) + 1), bool)
        rare[tokens[: len(tokens) - need + 1]] = member[tokens] = True
        templates.append((rare, member, len(tokens), need, math.floor(len(_hashes(t)) / threshold), [numbers(n) for n in re.findall(r"\{(.*?)\}", t)], label))
    kind = pa.struct([("phrase_starts", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()), ("n_words", pa.int64())])

    @F.arrow_udf("phrase_starts array<long>, phrase_labels array<string>, labels array<string>, score double, n_words long")
    def scan(column: pa.Array) -> pa.Array:
        texts, rows = texts_of(column), []
        for a, b in chunks(texts):
            h, bounds = hash_words(texts[a:b], NON_ALNUM, lower=True)
            at = np.minimum(np.searchsorted(words, h), len(words) - 1)
            found = np.where(words[at] == h, number[at], -1)
            doc = np.repeat(np.arange(b - a), np.diff(bounds))
            own = [([], set(), set(), [0.0]) for _ in range(b - a)]
            for sequence, label in sequences:
                for first in runs(found, sequence).tolist():
                    starts, base, _, best = own[doc[first]]
                    if doc[first] == doc[first + len(sequence) - 1]:
                        starts.append(first - int(bounds[doc[first]]))
                        base.add(label)
                        best[0] = 1.0
            for rare, member, size, need, reach, named, label in templates:
                for i in np.unique(doc[rare[found]]).tolist():
                    held = most_held(found[bounds[i] : bounds[i + 1]], member, reach, named)
                    if held >= need:
                        own[i][2].add(label)
                        own[i][3][0] = max(own[i][3][0], held / size)
            rows += [
                {"phrase_starts": sorted(starts), "phrase_labels": sorted(base), "labels": sorted(base | more), "score": best[0], "n_words": n}
                for (starts, base, more, best), n in zip(own, np.diff(bounds).tolist())
            ]
        return pa.array(rows, kind)

    return docs.withColumn(fresh(docs, "licenses"), scan(text_col))
