"""Document fingerprints from closed syncmers, in Spark SQL expressions only.

A run of five words is kept when the smallest of its word-pair hashes lies at one of its edges. That depends on the run
alone, not on what stands around it, so an edit changes only the anchors it touches. A fingerprint holds every anchor
with its position; two texts are alike as far as their anchors match in place, after shifting one text as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How far a matching anchor may lie from its place: a share of the longer text's anchors, and words at least.
DRIFT_SHARE, DRIFT_WORDS = 0.2, 5
_RUN = 5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once for each row."""
    return F.element_at(F.transform(F.array(value), then), 1)


def anchors(text: Column) -> Column:
    """The text's syncmers as an array of ``at`` (word position, from 0) and ``hash``.

    A text of one to four words has one anchor, all its words. Null, empty and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")

    def closed(pairs: Column) -> Column:
        inner = _RUN - 1
        starts = F.filter(
            F.sequence(F.lit(0), F.size(pairs) - inner),
            lambda i: F.least(pairs[i], pairs[i + inner - 1]) <= F.least(*(pairs[i + j] for j in range(1, inner - 1))),
        )
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(*(pairs[i + j] for j in range(inner))).alias("hash")))

    def of(hashes: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(hashes) - 2), lambda i: F.xxhash64(hashes[i], hashes[i + 1]))
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(hashes).alias("hash")))
        return F.when(F.size(hashes) >= _RUN, _let(pairs, closed)).when(F.size(hashes) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def fingerprint(anchored: Column) -> Column:
    """Anchors as text: 16 hexadecimal digits for each hash and 8 for its position, empty for a text without words."""
    return F.array_join(F.transform(anchored, lambda a: F.concat(F.lpad(F.hex(a.hash), 16, "0"), F.lpad(F.hex(a["at"]), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of all anchors of two texts that match: equal hashes, each used once, about the same shift apart.

    The shift is the median over equal anchors, so shared text counts wherever it stands, but parts in another order do
    not count together. 1 if neither text has anchors.
    """

    def merged(shift: Column) -> Column:
        left = F.transform(a, lambda x: F.struct(x.hash.alias("hash"), x["at"].alias("at"), F.lit(True).alias("left")))
        right = F.transform(b, lambda x: F.struct(x.hash.alias("hash"), (x["at"] + shift).alias("at"), F.lit(False).alias("left")))
        return F.sort_array(F.concat(left, right))

    def meet(x: Column, y: Column) -> Column:
        return (x.hash == y.hash) & (x.left != y.left)

    drift = F.greatest(F.lit(DRIFT_WORDS), (F.greatest(F.size(a), F.size(b)) * DRIFT_SHARE).cast("int"))

    def matched(both: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(None).cast("struct<hash:bigint,at:int,left:boolean>").alias("open"))

        def step(state: Column, x: Column) -> Column:
            hit = F.coalesce(meet(state.open, x) & (F.abs(state.open["at"] - x["at"]) <= drift), F.lit(False))
            return F.struct((state.n + hit.cast("int")).alias("n"), F.when(~hit, x).alias("open"))

        return F.aggregate(both, none, step, lambda state: state.n)

    def placed(both: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(1), F.size(both) - 1), lambda i: meet(both[i - 1], both[i]))
        shifts = F.sort_array(F.transform(pairs, lambda i: F.when(both[i].left, both[i]["at"] - both[i - 1]["at"]).otherwise(both[i - 1]["at"] - both[i]["at"])))
        middle = _let(shifts, lambda s: F.get(s, F.floor(F.size(s) / 2).cast("int")))
        return _let(middle, lambda m: F.when(m.isNull(), 0).when(m == 0, matched(both)).otherwise(matched(merged(m))))

    total = F.size(a) + F.size(b)
    some = _let(_let(merged(F.lit(0)), placed), lambda n: n / (total - n))
    return F.when(total == 0, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(some)
