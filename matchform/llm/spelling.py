"""Groups spelling variants: rare words one edit away from a much more frequent one.

Words of one edit's distance have almost the same letters: at most one letter too many and one too few. A trie arranges
words by how often each group of letters occurs in them, one group after the other. A depth-first search for a word's
neighbours has a budget of one surplus and one missing letter to spend on the way down; words at the leaves it reaches
are verified letter by letter.

The first levels of the trie are dealt to Spark tasks: each holds the words below one prefix, in blocks of bounded size,
and receives every word that can still reach that prefix within the budget.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.words import texts_of
from matchform.session import materialize

#: Latin letters of one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 32
#: Words of one prefix that share a task's trie; a larger prefix has several.
BLOCK = 50_000
#: Words searched for at a time, and pairs of words verified at a time.
_ASKED = 200_000
_PAIRS = 100_000
#: A part of the trie with no more pairs left than this is a leaf.
_LEAF = 1000
_WIDTH = 32


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough. A-Z count as lower case."""
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in texts_of(batch.column(0)):
                found.update(word.findall(text.lower().decode()))
            yield pa.record_batch([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter group (letters that agree in their low five bits) occurs in each word."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8) % GROUPS
    cells = np.repeat(np.arange(len(words)), sizes) * GROUPS + letters
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def prefixes(counts: np.ndarray) -> np.ndarray:
    """The top of the trie: occurrences of three broad groups, every fourth letter each."""
    return np.stack([counts[:, i::4].sum(1) for i in range(3)], axis=1)


#: Differences of prefixes that one surplus and one missing letter allow.
STEPS = np.array([s for s in np.ndindex(3, 3, 3) if (np.array(s) == 2).sum() <= 1 and (np.array(s) == 0).sum() <= 1]) - 1


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last ``_WIDTH`` letters of every word, the last ones in reverse, and the words' lengths."""
    ends = [[w[:_WIDTH].ljust(_WIDTH, b"\0") for w in words], [w[-_WIDTH:][::-1].ljust(_WIDTH, b"\0") for w in words]]
    first, last = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _WIDTH) for x in ends)
    return first, last, np.array([len(w) for w in words], np.int64)


def one_edit(words: list[bytes], shape: tuple[np.ndarray, np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows of ``words`` (``shape`` is their ``padded``) differ by exactly one inserted, deleted or replaced letter."""
    first, last, sizes = shape
    longest, apart = np.maximum(sizes[a], sizes[b]), np.abs(sizes[a] - sizes[b])
    same = np.zeros(len(a), np.int64)
    for side in (first, last):
        differ = side[a] != side[b]
        at = differ.argmax(1)
        same += np.where(differ[np.arange(len(a)), at], at, _WIDTH)
    out = (same >= longest - 1) & (apart <= 1) & (same < 2 * _WIDTH)
    for i in np.flatnonzero((longest > _WIDTH) & (apart <= 1)):
        x, y = sorted((words[a[i]], words[b[i]]), key=len)
        at = next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
        out[i] = x != y and x[at + (len(x) == len(y)) :] == y[at + 1 :]
    return out


#: What is spent (1: the surplus letter, 2: the missing one) after meeting a count that is one lower, equal or one
#: higher than a word's own; 4 means that the budget does not allow it. Rows: the difference, columns: spent before.
_SPEND = np.array([[2, 3, 4, 4], [0, 1, 2, 3], [1, 4, 3, 4], [4, 4, 4, 4]], np.uint8).reshape(-1)


def search(members: np.ndarray, asked: np.ndarray):
    """Pairs (row of ``asked``, row of ``members``) whose letter counts differ by at most one surplus and one missing.

    Goes down the trie of the members' counts, depth first, with all asked words that can still pay for the way.
    Small parts are not opened further, so some pairs may be further apart.
    """
    levels = np.argsort(-members.var(axis=0), kind="stable")
    order = np.lexsort(members[:, levels[::-1]].T)
    members, asked = (np.ascontiguousarray(np.minimum(x, 250).astype(np.uint8)[:, levels].T) for x in (members[order], asked))
    todo = [(0, len(order), 0, np.arange(asked.shape[1]), np.zeros(asked.shape[1], np.uint8))]
    while todo:
        low, high, level, rows, spent = todo.pop()
        if level == GROUPS or (high - low) * len(rows) <= _LEAF:
            step = max(1, _PAIRS // (high - low))
            for i in range(0, len(rows), step):
                yield np.repeat(rows[i : i + step], high - low), np.tile(order[low:high], len(rows[i : i + step]))
            continue
        counts, own = members[level, low:high], asked[level][rows] + np.uint8(1)
        cuts = [0, *(np.flatnonzero(counts[1:] != counts[:-1]) + 1).tolist(), high - low]
        for a, b in zip(cuts, cuts[1:]):
            after = _SPEND[np.minimum(own - counts[a], 3) << 2 | spent]
            keep = np.flatnonzero(after < 4)
            if len(keep):
                todo.append((low + a, low + b, level + 1, rows[keep], after[keep]))


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words of ``counted`` that are one edit apart, both ways round."""

    def route(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            if not words:
                continue
            own = prefixes(letter_counts([w.encode("latin-1") for w in words]))
            own_key, keys = (np.array([1 << 42, 1 << 21, 1]) @ p.T for p in (own, (own[:, None] + STEPS).reshape(-1, 3)))
            valid = (own[:, None] + STEPS).reshape(-1, 3).min(1) >= 0
            at = np.repeat(np.arange(len(words)), len(STEPS))[valid]
            take = pa.array(np.concatenate([np.arange(len(words)), at]))
            member = pa.array(np.arange(len(take)) < len(words))
            yield pa.record_batch([pa.array(np.concatenate([own_key, keys[valid]])), member, batch.column(0).take(take), batch.column(1).take(take)], names=["prefix", "member", "word", "n"])

    routed = counted.select("word", "n").mapInArrow(route, "prefix long, member boolean, word string, n long")
    sizes = routed.groupBy("prefix").agg(
        F.expr(f"cast(ceil(count_if(member) / {BLOCK}.0) as int)").alias("tries"), F.expr(f"cast(ceil(count_if(not member) / {_ASKED}.0) as int)").alias("asked"),
    ).where("tries > 0")
    block = F.pmod(F.xxhash64("word"), F.when(F.col("member"), F.col("tries")).otherwise(F.col("asked"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("member"), F.col("asked")).otherwise(F.col("tries")) - 1))
    placed = routed.join(sizes, "prefix").withColumn("own", block).withColumn("other", others)
    cell = placed.select("prefix", F.when(F.col("member"), F.col("own")).otherwise(F.col("other")).alias("trie"), F.when(F.col("member"), F.col("other")).otherwise(F.col("own")).alias("part"), "member", "word", "n")

    def find(rows: pa.Table) -> pa.Table:
        member = np.array(rows["member"].to_pylist(), bool)
        words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
        names, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
        in_trie, asked = np.flatnonzero(member), np.flatnonzero(~member)
        pairs, left, right, held = [np.zeros((2, 0), np.int64)], [], [], 0

        def verify():
            a, b = np.concatenate(left), np.concatenate(right)
            pairs.append(np.stack([a, b])[:, one_edit(words, shape, a, b)])

        if len(in_trie) and len(asked):
            counts, shape = letter_counts(words), padded(words)
            for a, b in search(counts[in_trie], counts[asked]):
                left.append(asked[a])
                right.append(in_trie[b])
                held += len(a)
                if held >= _PAIRS:
                    verify()
                    left, right, held = [], [], 0
            if left:
                verify()
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"word": names.take(pa.array(a)), "near": names.take(pa.array(b)), "near_n": pa.array(n[b], pa.int64())})

    return cell.groupBy("prefix", "trie", "part").applyInArrow(find, "word string, near string, near_n long")


def group_spellings(counted: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual spelling of every word in ``counted`` (distinct ``word`` of Latin-1 letters, ``n``).

    ``form`` is the most frequent word one edit away (ties: the first in code-point order), if it occurs at least
    ``ratio`` times as often, else null. ``root`` follows forms to the last, and is the word itself where there is none.
    Also ``n_near``, the number of words one edit away, and ``form_n``. An empty table gives none.
    """
    counted = materialize(counted)
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = F.coalesce(-F.col("best.minus_n") >= ratio * F.col("n"), F.lit(False))
    formed = materialize(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    ))
    # Forms grow by the ratio at each step, so chains are short; every pass doubles how far a word has followed its own.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = roots.join(roots.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = materialize(step)
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
