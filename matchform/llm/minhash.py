"""Finds near-duplicate documents with b-bit MinHash (Li and König, 2010).

Every document's shingle set is reduced to ``HASHES`` minima. Bands of ``ROWS`` minima nominate candidates. Of each
minimum only the low ``BITS`` bits are kept, packed into four 64-bit words: equal bits are counted with XOR and
corrected for chance matches, which passes over most candidates before any full set is moved. The rest are confirmed
on their full sets.

Each document is first held against one leader of its bands, which settles tight groups of copies in linear work. Only
documents of a band that are still in different groups meet each other, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import schema_with
from matchform.llm.jaccard_join import components, forest, meetings, overlaps, shingle_sets, similar
from matchform.llm.repeats import FILTER_BITS, is_repeated, repeated_hashes
from matchform.llm.words import mix, texts_of
from matchform.session import materialize

#: 32 bands of 4 minima: two sets of similarity 0.8 share no band once in twenty million pairs.
HASHES = 128
ROWS = 4
BITS = 2
#: How far an estimate may lie below the threshold: almost five standard deviations at similarity 0.8.
SLACK = 0.2
_TOKENS = 1 << 16
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """``HASHES`` minima of every set (none may be empty), one row each."""
    tokens = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(tokens * f + s, starts) for f, s in zip(_FACTORS, _SHIFTS)], axis=1)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of minima."""
    key = np.arange(HASHES // ROWS, dtype=np.uint64)[None, :]
    for i in range(ROWS):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + low[:, i::ROWS])
    return key


def pack(low: np.ndarray) -> np.ndarray:
    """The low bits of the minima, one bit plane after the other, as 64-bit words."""
    bits = mix(low)
    planes = [np.packbits((bits >> np.uint64(i)).astype(np.uint8) & 1, axis=1) for i in range(BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two packed sketches: equal minima, less those that agree by chance."""
    words = HASHES // 64
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + words].bitwiseXOR(b[i + words]))) for i in range(words)), F.lit(0))
    chance = 0.5**BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _sketched(texts: list[bytes], words: int):
    """Shingle sets of ``texts``, some at a time, with the minima of those that are not empty."""
    part, size = [], 0
    for s in shingle_sets(texts, words):
        part.append(s)
        size += len(s)
        if size >= _TOKENS:
            yield part, minima(full) if (full := [s for s in part if len(s)]) else None
            part, size = [], 0
    if part:
        yield part, minima(full) if (full := [s for s in part if len(s)]) else None


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8")[::2]


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows on either side of a cell; a block that meets itself stands on both."""
    left = np.array(cell["left"].to_pylist(), bool)
    alone = cell["inner"][0].as_py() and cell["a"][0].as_py() == cell["b"][0].as_py()
    return np.flatnonzero(left), np.flatnonzero(left if alone else ~left)


def minhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row for each document: the id, ``n_shingles`` and ``component_id``, the smallest id its links lead to.

    Two documents link when their sets of ``words``-word shingles (A-Z in lower case) have a Jaccard similarity of at
    least ``percent`` / 100, which should be 0.7 or more for the bands to find them. Texts without words (null, empty,
    blank) have no shingles and link with nothing. Repeated rows are identical documents. A row without an id gets its
    group's id, or null, and is never a group's id itself.
    """
    narrow = docs.select(id_col, text_col)

    def bands(batch):
        for _, low in _sketched(texts_of(batch.column(1)), words):
            if low is not None:
                yield band_keys(low).reshape(-1)

    table = repeated_hashes(narrow, bands, filter_bits)

    def sign(batches):
        for batch in batches:
            sizes, keys, sketches, found = [], [], [], []
            for part, low in _sketched(texts_of(batch.column(1)), words):
                sizes += [len(s) for s in part]
                keys += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in part]
                own, packed = (band_keys(low), pack(low)) if low is not None else ([], [])
                row = iter(zip(own, packed))
                for s in part:
                    own, sketch = next(row) if len(s) else (None, None)
                    held = own is not None and is_repeated(table.value, own)
                    found.append(np.where(held, own, 0).view(np.int64) if np.any(held) else None)
                    sketches.append(sketch if np.any(held) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column(0), *columns], names=[id_col, "n_shingles", "class", "sketch", "bands"])

    signed = materialize(narrow.mapInArrow(sign, schema_with(docs, id_col, "n_shingles long, class binary, sketch array<long>, bands array<long>")))
    classes = materialize(signed.where("bands is not null").groupBy("class").agg(F.min(id_col).alias("first_id"), F.first(F.struct("sketch", "bands")).alias("one")).select("class", "first_id", "one.*"))

    # Every band's smallest class leads it; a class is first held against the likeliest of its leaders.
    in_band = classes.select("class", "sketch", F.explode("bands").alias("band")).where("band != 0")
    leaders = in_band.groupBy("band").agg(F.min(F.struct("class", "sketch")).alias("leader"), F.max("class").alias("last")).where("leader.class < last")
    nominated = materialize(in_band.join(materialize(leaders.drop("last")), "band").select("class", "band", F.col("leader.class").alias("leader"), likeness(F.col("sketch"), F.col("leader.sketch")).alias("likeness")))
    near = percent / 100 - SLACK
    best = nominated.where((F.col("likeness") >= near) & (F.col("class") > F.col("leader"))).groupBy("class").agg(F.max_by("leader", F.struct("likeness", "leader")).alias("leader"))

    # Full sets are read from the texts once more, for classes that share a band with another.
    wanted = repeated_hashes(nominated.select("class").distinct(), lambda b: iter([np.repeat(_digests(b.column(0).to_pylist()), 2)]), filter_bits)

    def full_sets(batches):
        for batch in batches:
            raw = [s.tobytes() for s in shingle_sets(texts_of(batch.column(0)), words) if len(s)]
            keys = [xxhash.xxh3_128_digest(s) for s in raw]
            keep = np.flatnonzero(is_repeated(wanted.value, _digests(keys)))
            yield pa.record_batch([pa.array([keys[i] for i in keep], pa.binary()), pa.array([raw[i] for i in keep], pa.binary())], names=["class", "tokens"])

    sets = materialize(narrow.select(text_col).mapInArrow(full_sets, "class binary, tokens binary").groupBy("class").agg(F.first("tokens").alias("tokens")))

    held = best.join(sets, "class").join(sets.toDF("leader", "leader_tokens"), "leader")
    links = materialize(held.where(similar(percent)("tokens", "leader_tokens")).select(F.col("class").alias("a"), F.col("leader").alias("b")))

    # Bands whose classes are not all linked by now: everyone outside the largest linked part meets everyone.
    roots = classes.join(components(links), F.col("class") == F.col("node"), "left").select("class", "sketch", "bands", F.coalesce("root", "class").alias("root"))
    roots = materialize(roots)
    placed = materialize(nominated.select("class", F.col("band").alias("group")).join(roots.select("class", "root"), "class"))
    largest = placed.groupBy("group", "root").agg(F.count("*").alias("n")).groupBy("group").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("parts"))
    open_rows = placed.join(materialize(largest.where("parts > 1")), "group").select("class", "group", (F.col("root") != F.col("main.root")).alias("member"))
    cells = meetings(materialize(open_rows)).join(roots, "class")
    limit = int((1 - near) * (1 - 0.5**BITS) * HASHES)

    def likely(cell: pa.Table) -> pa.Table:
        """Rows of a cell with a likely partner in another linked part, each pair only in the first band that it shares."""
        left, right = _sides(cell)
        keep = np.zeros(len(cell), bool)
        if len(left) and len(right):
            sketch, bands = np.array(cell["sketch"].to_pylist(), np.int64).view(np.uint64), np.array(cell["bands"].to_pylist(), np.int64)
            root = np.unique(np.array(cell["root"].to_pylist(), object), return_inverse=True)[1]
            half = HASHES // 64
            differ = sum(np.bitwise_count((sketch[left, None, w] ^ sketch[None, right, w]) | (sketch[left, None, w + half] ^ sketch[None, right, w + half])).astype(int) for w in range(half))
            i, j = np.nonzero((differ <= limit) & (root[left][:, None] != root[right]))
            i, j = left[i], right[j]
            shared = np.argmax((bands[i] == bands[j]) & (bands[i] != 0), axis=1) if len(i) else i
            here = bands[i, shared] == cell["group"][0].as_py()
            keep[i[here]] = keep[j[here]] = True
        return cell.select(["group", "inner", "a", "b", "class", "left"]).filter(pa.array(keep))

    def confirm(cell: pa.Table) -> pa.Table:
        left, right = _sides(cell)
        keys, tokens = cell["class"].to_pylist(), [np.frombuffer(x, np.uint64) for x in cell["tokens"].to_pylist()]
        pairs = []
        if len(left) and len(right):
            both, sizes = overlaps([tokens[i] for i in left], [tokens[i] for i in right]), np.array([len(s) for s in tokens])
            linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
            pairs = [(keys[left[i]], keys[right[j]]) for i, j in forest(linked) if left[i] != right[j]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    where = ["group", "inner", "a", "b"]
    chosen = materialize(cells.groupBy(*where).applyInArrow(likely, "group long, inner boolean, a int, b int, class binary, left boolean"))
    more = chosen.join(sets, "class").groupBy(*where).applyInArrow(confirm, "a binary, b binary")

    nodes = components(links.unionAll(more))
    joined = classes.select("class", "first_id").join(nodes, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component"))
    found = joined.join(smallest, "root").select("class", "component")
    return signed.join(found, "class", "left").select(id_col, "n_shingles", F.coalesce("component", id_col).alias("component_id"))
