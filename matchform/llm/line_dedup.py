"""Removes lines that several documents share, keeping them in the first document only.

Two Bloom filters (seen once, seen again) over all line keys single out suspected repeats. Only those are
shuffled, as 16-byte key digests, to confirm the repeat and to choose the document that keeps the line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh, schema_with, with_text
from matchform.llm.repeats import FILTER_BITS, is_repeated, repeated_hashes
from matchform.llm.words import texts_of
from matchform.session import materialize


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 16-byte digest for each line that is long enough to be compared, None for the others.

    Lines compare without white space at their ends and with A-Z in lower case.
    """
    out = []
    for line in text.lower().split(b"\n"):
        line = line.strip()
        long = len(line) >= 4 * min_chars or len(line) >= min_chars and len(line.decode("utf-8", "replace")) >= min_chars
        out.append(xxhash.xxh3_128_digest(line) if long else None)
    return out


def _words64(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8")[::2]


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drops every line of at least ``min_chars`` characters from all documents but the one with the smallest id.

    Returns all rows and columns with the text rewritten (``n_chars``, where present, follows it), plus the struct
    column ``line_dedup`` (``n_lines`` before dropping, ``n_dropped``), its name extended if taken. A null or empty
    text is one empty line and stays as it is. Repeats within one document stay. Rows that repeat an id count as one
    document. Rows without an id are left alone, and their lines don't count.
    """
    narrow = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())

    def hashes(batch):
        found = [k for text in texts_of(batch.column(1)) for k in {*line_keys(text, min_chars)} - {None}]
        yield _words64(found)

    table = repeated_hashes(narrow, hashes, filter_bits)

    def suspects(batches):
        for batch in batches:
            at, keys = [], []
            for i, text in enumerate(texts_of(batch.column(1))):
                own = [*({*line_keys(text, min_chars)} - {None})]
                keys += own
                at += [i] * len(own)
            keep = np.flatnonzero(is_repeated(table.value, _words64(keys)))
            ids = batch.column(0).take(pa.array(np.array(at, np.int64)[keep]))
            yield pa.record_batch([ids, pa.array([keys[k] for k in keep], pa.binary())], names=[id_col, "line_key"])

    shared = materialize(narrow.mapInArrow(suspects, schema_with(docs, id_col, "line_key binary")))
    # Written, so that the join below reads plain shuffles, which adaptive execution can split at a very common line.
    keepers = materialize(shared.groupBy("line_key").agg(F.min(id_col).alias("keeper"), F.max(id_col).alias("last")).where("keeper < last"))
    drop_id, keys = fresh(docs, "drop_id"), fresh(docs, "drop_keys")
    drops = (
        shared.join(keepers, "line_key").where(F.col(id_col) > F.col("keeper"))
        .groupBy(F.col(id_col).alias(drop_id)).agg(F.collect_set("line_key").alias(keys))
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts_of(texts), dropped.to_pylist()):
            lines = text.split(b"\n")
            n_lines.append(len(lines))
            if drop:
                drop = {*drop}
                lines = [x for x, k in zip(lines, line_keys(text, min_chars)) if k not in drop]
            kept.append(b"\n".join(lines))
            n_dropped.append(n_lines[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    done = fresh(docs, "line_dedup")
    out = docs.join(drops.hint("shuffle_hash"), docs[id_col] == drops[drop_id], "left").withColumn(done, rewrite(text_col, keys))
    text = F.when(F.col(done).n_dropped > 0, F.col(done).text).otherwise(F.col(text_col))
    out = with_text(out, text_col, text)
    return out.withColumn(done, F.struct(F.col(done).n_lines.alias("n_lines"), F.col(done).n_dropped.alias("n_dropped"))).drop(drop_id, keys)
