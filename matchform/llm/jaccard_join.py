"""Finds groups of near-identical documents by the Jaccard similarity of their word shingles.

Exact, in four steps:

1. Every document shows the smallest of its shingles. Those that share too few of them with others cannot have a
   partner and are left where they are; identical shingle sets become one class.
2. Every class is held against the most typical one among those that share its rarest shingles. Classes linked in this
   way form one group. The token-group matrix holds, for each group, its members' rarest shingles; a class asks only
   larger groups that share one of its own rarest.
3. A task opens one group for a block of asking classes. Askers whose overlap with the union of the group's tokens is
   too small are passed over; the others are compared with every member at once.
4. Tasks return only links that join separate documents, and Spark reduces these to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import schema_with
from matchform.llm.repeats import FILTER_BITS, is_repeated, repeated_hashes
from matchform.llm.words import chunks, doc_grams, hash_grams, hash_words, mix, texts_of
from matchform.session import materialize

#: Classes of a group that meet in one task. Larger groups are opened in several blocks.
BLOCK = 256


def shingle_sets(texts: list[bytes], words: int):
    """The sorted distinct shingle hashes of each text. A text of fewer words has one shingle, its whole word sequence."""
    for a, b in chunks(texts):
        h, bounds = hash_words(texts[a:b], lower=True)
        grams, at = doc_grams(h, bounds, words)
        for i in range(b - a):
            n = bounds[i + 1] - bounds[i]
            yield hash_grams(h[bounds[i] : bounds[i + 1]], n) if 0 < n < words else np.unique(grams[at[i] : at[i + 1]])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, counted over the tokens both sides hold, a few thousand at a time."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    sides = []
    for sets, tokens in ((left, a), (right, b)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        col = np.searchsorted(shared, tokens)
        held = np.flatnonzero(shared[np.minimum(col, len(shared) - 1)] == tokens) if len(shared) else []
        order = held[np.argsort(col[held], kind="stable")] if len(shared) else held
        sides.append((row[order], col[order]))
    total = np.zeros((len(left), len(right)), np.float32)
    for lo in range(0, len(shared), 4096):
        blocks = []
        for (row, col), n in zip(sides, total.shape):
            part = slice(*np.searchsorted(col, [lo, lo + 4096]))
            block = np.zeros((n, min(4096, len(shared) - lo)), np.float32)
            block[row[part], col[part] - lo] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total.astype(np.int64)


def small(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that a task holds the shingles of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def needed(n: int, percent: int) -> tuple[int, int]:
    """How many of its smallest shingles a set of ``n`` shows, and how many of these every partner shows too.

    Partners have at least t = ceil(n * percent / 100) shingles in common. The first m of these are among the n - t + m
    smallest of either set, for any m up to t; m grows with the set, so that a few common phrases make no partner.
    """
    t = -(-n * percent // 100)
    return n - t + 1 + n // 25, min(1 + t // 25, 255)


def signature(shingles: np.ndarray, percent: int) -> int:
    """A number for the set: 56 bits of its hash, and the count of shown shingles that it needs to share."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) & ~255 | needed(len(shingles), percent)[1]


def may_have_partner(texts: DataFrame, words: int, percent: int, filter_bits: int = FILTER_BITS) -> Broadcast:
    """A filter, for ``is_repeated``, of the mixed signatures of all sets that may have a partner among different sets.

    Every set shows its smallest shingles. They are moved as packed numbers and compared slice by slice, so the work and
    the room it takes grow with the texts alone, and the filter only with the sets that are found.
    """

    def show(batches):
        for batch in batches:
            shown, signs, counts = [np.zeros(0, np.uint64)], [], []
            for s in shingle_sets(texts_of(batch.column(0)), words):
                if len(s):
                    shown.append(s[: needed(len(s), percent)[0]])
                    signs.append(signature(s, percent))
                    counts.append(len(shown[-1]))
            # The smallest shingles of long texts have low values; mixing deals them evenly to slices.
            h = mix(np.concatenate(shown))
            order = np.argsort(h)
            h, owner = h[order], np.repeat(np.array(signs, np.uint64), counts)[order]
            part = (h >> np.uint64(52)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = [*cuts[1:], len(part)]
            low = (h >> np.uint64(20)).astype("<u4")
            yield pa.record_batch([pa.array(part[cuts], pa.int32()), *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in (low, owner))], names=["slice", "shown", "signs"])

    def compare(rows: pa.Table) -> pa.Table:
        shown, signs = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("shown", "<u4"), ("signs", np.uint64)))
        order = np.lexsort((signs, shown))
        shown, signs = shown[order], signs[order]
        new = np.diff(shown, prepend=np.int64(-1)) != 0
        # Copies of one set count once.
        once = new | (np.diff(signs, prepend=np.uint64(0)) != 0)
        shown, signs = shown[once], signs[once]
        same = shown[1:] == shown[:-1]
        found, counts = np.unique(signs[np.append(same, False) | np.insert(same, 0, False)], return_counts=True)
        return pa.table({"sign": pa.array(found.view(np.int64)), "shared": pa.array(counts, pa.int64())})

    def twice(batch: pa.RecordBatch):
        yield np.repeat(mix(batch.column(0).to_numpy().view(np.uint64)), 2)

    shared = texts.mapInArrow(show, "slice int, shown binary, signs binary").groupBy("slice").applyInArrow(compare, "sign long, shared long")
    return repeated_hashes(shared.groupBy("sign").agg(F.sum("shared").alias("shared")).where("shared >= sign & 255").select("sign"), twice, filter_bits)


def similar(percent: int):
    """A function of two columns of shingle sets: is their Jaccard similarity at least ``percent`` / 100?"""

    @F.arrow_udf("boolean")
    def reaches(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            out.append(100 * both >= percent * ((len(x) + len(y)) // 8 - both))
        return pa.array(out, pa.bool_())

    return reaches


def similar_by_shared(percent: int):
    """A function of two shingle sets: is their Jaccard similarity at least ``percent`` / 100?

    Each set is given by its size and its shingles that other sets hold too; no others can be in an intersection.
    """

    @F.arrow_udf("boolean")
    def reaches(n: pa.Array, a: pa.Array, m: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for size, x, other, y in zip(n.to_pylist(), a, m.to_pylist(), b):
            both = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
            out.append(100 * both >= percent * (size + other - both))
        return pa.array(out, pa.bool_())

    return reaches


def forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Links that are enough to reach every linked row and column of the matrix: at most one for each."""
    n, free_rows, free_cols, out = len(links), links.any(1), links.any(0), []
    while free_rows.any():
        todo = [int(np.argmax(free_rows))]
        free_rows[todo[0]] = False
        while todo:
            i = todo.pop()
            found = np.flatnonzero(links[i] & free_cols if i < n else links[:, i - n] & free_rows)
            (free_cols if i < n else free_rows)[found] = False
            out += [(i, int(j)) if i < n else (int(j), i - n) for j in found]
            todo += [int(j) + n if i < n else int(j) for j in found]
    return out


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the component's smallest node.

    Each pass ties every node to its smallest neighbour, first from above, then from below, until nothing changes.
    """
    edges, before = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low.toDF("a", "b"))
        edges = materialize(edges.distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.toDF("node", "root").unionAll(edges.select("b", "b").distinct())
        before = now


def meetings(rows: DataFrame) -> DataFrame:
    """Deals groups of any size into cells of at most two blocks: rows ``(group, inner, a, b, class, left)``.

    ``rows`` holds ``class``, ``group`` and ``member``. Members of a group meet each other and every class that is not
    a member; in a cell, the rows marked ``left`` meet the others. An inner cell with ``a = b`` is one block of members
    that meet among themselves.
    """
    blocks = rows.groupBy("group").agg(
        F.expr(f"cast(ceil(count_if(member) / {BLOCK}.0) as int)").alias("member_blocks"),
        F.expr(f"cast(ceil(count_if(not member) / {BLOCK}.0) as int)").alias("ask_blocks"), F.count("*").alias("rows"),
    ).where("rows > 1")
    # Members meet each other in pairs of blocks (i <= j); other classes meet every block of members.
    placed = rows.join(blocks, "group").withColumn("i", F.pmod(F.xxhash64("class", F.lit(1)), F.when(F.col("member"), F.col("member_blocks")).otherwise(F.col("ask_blocks"))).cast("int"))
    return placed.select(
        "class", "group", "member", "i",
        F.explode(F.expr("""case when member then concat(
            transform(sequence(0, member_blocks - 1), j -> struct(true as inner, least(i, j) as a, greatest(i, j) as b)),
            if(ask_blocks > 0, transform(sequence(0, greatest(ask_blocks, 1) - 1), j -> struct(false as inner, i as a, j as b)), array()))
            else transform(sequence(0, member_blocks - 1), j -> struct(false as inner, j as a, i as b)) end""")).alias("cell"),
    ).select("group", "cell.*", "class", F.expr("if(inner, i = a, member)").alias("left"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row for each document: the id, ``n_shingles`` and ``component_id``, the smallest id its links lead to.

    Two documents link when their sets of ``words``-word shingles (A-Z in lower case) have a Jaccard similarity of at
    least ``percent`` / 100. Texts without words (null, empty, blank) have no shingles and link with nothing. Repeated
    rows are identical documents. A row without an id gets its group's id, or null, and is never a group's id itself.
    """
    narrow = docs.select(id_col, text_col)
    near = may_have_partner(narrow.select(text_col), words, percent, filter_bits)

    def signatures(batches):
        for batch in small(batches):
            found = list(shingle_sets(texts_of(batch.column(1)), words))
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found]
            met = is_repeated(near.value, mix(np.array([signature(s, percent) for s in found], np.uint64)))
            sets = [s.tobytes() if len(s) and m else None for s, m in zip(found, met)]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=[id_col, "n_shingles", "class", "tokens"])

    signed = materialize(narrow.mapInArrow(signatures, schema_with(docs, id_col, "n_shingles long, class binary, tokens binary")))
    classes = materialize(signed.where("tokens is not null").groupBy("class").agg(F.first("tokens").alias("tokens")))

    def all_tokens(batch):
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)

    # Which shingles do several classes hold, and which are so common that even a few of the classes repeat them? The
    # latter only sets the order of shingles, on which speed depends but no result.
    held = repeated_hashes(classes.select("tokens"), all_tokens, filter_bits)
    common = [repeated_hashes(classes.where(F.pmod(F.xxhash64("class"), F.lit(n)) == 0).select("tokens"), all_tokens, min(filter_bits, 26)) for n in (16, 256)]

    def rank(batches):
        for batch in small(batches):
            sizes, levels, ranked, rare = [], [], [], []
            for raw in batch.column(1).to_pylist():
                tokens = np.frombuffer(raw, np.uint64)
                n, known = len(tokens), tokens[is_repeated(held.value, tokens)]
                level = sum(is_repeated(c.value, known).astype(np.int8) for c in common)
                known = known[np.argsort(level, kind="stable")].view(np.int64)
                # Any partner shares at least ceil(n * percent / 100) shingles; so it shares one of the n - that + 1 rarest.
                first = max(0, len(known) + 1 - -(-n * percent // 100))
                sizes.append(n)
                levels.append(int(level.min(initial=3)))
                ranked.append(known)
                rare.append(known[:first])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(levels, pa.int32()), pa.array(ranked, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.int64()))], names=["class", "n", "level", "tokens", "rare"])

    ranked = classes.select("class", "tokens").mapInArrow(rank, "class binary, n long, level int, tokens array<long>, rare array<long>").where("size(rare) > 0")
    # A class without changes of its own is typical: all of its shingles are common.
    typical = F.struct((F.size("tokens") / F.col("n")).alias("shared"), "level", "class")
    rarest = materialize(ranked.select("class", "n", F.size("tokens").alias("known"), typical.alias("typical"), "rare"))
    # Sets are moved only where two are compared, and without shingles that no other class holds.
    sets = ranked.select("class", "n", "tokens")
    by_token = rarest.select("class", "n", "typical", F.explode("rare").alias("token"))

    # Every class is held against one leader, the most typical class that shares its rarest shingles. That settles copies.
    leaders = materialize(by_token.groupBy("token").agg(F.max("typical").getField("class").alias("leader"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    led = by_token.select("class", "token").join(leaders, "token").where("class != leader").groupBy("class", "leader").count()
    led = led.groupBy("class").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    close = led.join(sets, "class").join(sets.toDF("leader", "leader_n", "leader_tokens"), "leader").where(similar_by_shared(percent)("n", "tokens", "leader_n", "leader_tokens"))
    close = materialize(close.select(F.col("class").alias("a"), F.col("leader").alias("b")))

    # What is linked by now is one group. Small groups ask larger ones that hold one of their rarest shingles.
    grouped = rarest.join(components(close), F.col("class") == F.col("node"), "left")
    grouped = materialize(grouped.select("class", "n", "known", "rare", F.coalesce("root", "class").alias("group")))
    sizes = materialize(grouped.groupBy("group").agg(F.count("*").alias("size")))
    ranks = grouped.join(sizes, "group").select("class", "n", "known", F.struct("size", "group").alias("own"), F.posexplode("rare").alias("place", "token"))
    ranks = ranks.withColumn("after", F.col("known") - F.col("place") - 1)
    matrix = materialize(ranks.groupBy("token", F.col("own").alias("asked")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("after").alias("rest")))
    # The first shingle that two sets share, from the rarest on, leaves enough behind it in both; and their sizes are close.
    enough = (100 + percent) * (1 + F.least("after", "rest")) >= percent * (F.col("n") + F.col("least"))
    fits = (F.col("own") < F.col("asked")) & enough & (100 * F.col("most") >= percent * F.col("n"))
    asks = materialize(ranks.join(matrix, "token").where(fits).select("class", F.col("asked.group").alias("group")).distinct())

    # Askers and members of a group meet in cells of one block each.
    blocks = asks.groupBy("group").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}.0) as int)").alias("askers")).join(sizes, "group")
    blocks = materialize(blocks.select("group", "askers", F.expr(f"cast(ceil(size / {BLOCK}.0) as int)").alias("members")))

    def deal(rows: DataFrame, own: str, others: str, asks: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("class", F.lit(1)), own).cast("int").alias(own)
        return rows.join(blocks, "group").select("class", "group", F.lit(asks).alias("asks"), block, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others))

    met = deal(asks, "askers", "members", True).unionByName(deal(grouped.select("class", "group"), "members", "askers", False))

    def open_group(cell: pa.Table) -> pa.Table:
        keys = cell["class"].to_pylist()
        tokens = [x.values.to_numpy() for x in cell["tokens"].combine_chunks()]
        many = cell["n"].to_numpy()
        asking = np.array(cell["asks"].to_pylist(), bool)
        left, right = np.flatnonzero(~asking).tolist(), np.flatnonzero(asking).tolist()
        pairs = []
        if left and right:
            union = np.unique(np.concatenate([tokens[i] for i in left]))
            right = [i for i in right if 100 * len(np.intersect1d(tokens[i], union, assume_unique=True)) >= percent * many[i]]
        if left and right:
            both = overlaps([tokens[i] for i in left], [tokens[i] for i in right])
            links = 100 * both >= percent * (many[left][:, None] + many[right][None, :] - both)
            pairs = [(keys[left[i]], keys[right[j]]) for i, j in forest(links)]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    links = close.unionAll(met.join(sets, "class").groupBy("group", "askers", "members").applyInArrow(open_group, "a binary, b binary"))
    nodes = components(links)
    # Copies of one text are one class, with or without a partner.
    firsts = signed.where("class is not null").groupBy("class").agg(F.min(id_col).alias("first_id"))
    linked = firsts.join(nodes, F.col("class") == F.col("node"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component"))
    found = firsts.join(linked.join(smallest, "root").select("class", "component"), "class", "left").select("class", F.coalesce("component", "first_id").alias("component"))
    return signed.select(id_col, "n_shingles", "class").join(found, "class", "left").select(id_col, "n_shingles", F.coalesce("component", id_col).alias("component_id"))
