"""Removes passages that occurred earlier in the corpus, by seed and extend.

Seeds are winnowed anchors: of the short word runs inside every window of the threshold length, the one with the
smallest hash. Equal windows have equal anchors, so documents that share a passage meet on its anchors. The stretch
around an anchor is then compared whole, and window by window only where an anchor has several surroundings;
neighbouring matches join into the longest repeated passages. Fixed-size filters single out what may repeat, so that
only such places are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.frames import fresh, schema_with, with_text
from matchform.llm.repeats import FILTER_BITS, is_repeated, repeated_hashes
from matchform.llm.words import chunks, doc_grams, hash_words, mix, texts_of
from matchform.session import materialize


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value (the last of equals) in every run of ``width`` values."""
    low, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        right = low[step:] <= low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        span += step
    return at


def _seeds(texts: list[bytes], min_words: int):
    """Windows of ``texts`` (hashes, bounds per text), and where in that array each anchor's windows start, with its hash."""
    seed = max(1, min_words * 2 // 5)
    h, bounds = hash_words(texts)
    windows, at = doc_grams(h, bounds, min_words)
    if not len(windows):
        return windows, at, np.zeros(0, np.int64), windows
    grams, gram_at = doc_grams(h, bounds, seed)
    lowest = _lowest(grams, min_words - seed + 1)
    counts = np.diff(at)
    lowest = lowest[np.repeat(gram_at[:-1] - at[:-1], counts) + np.arange(at[-1])]
    cuts = np.flatnonzero(np.diff(lowest, prepend=-1))
    return windows, at, cuts, grams[lowest[cuts]]


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Removes each word inside a run of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same document. Returns all rows and columns; a
    text that lost words becomes its other words joined by single spaces (``n_chars``, where present, follows it), other
    texts stay as they are. Adds the struct column ``passage_dedup`` (``n_words`` before removal, ``n_removed``), its
    name extended if taken. Null and empty texts have no words. An id stands for one text: identical repeated rows lose
    nothing to each other. Rows without an id lose only what repeats within them, and no other row loses to them.
    """
    key = F.xxhash64(id_col).alias("id_key")
    narrow = docs.select(id_col, text_col, key).where(F.col(id_col).isNotNull())

    def hashes(batch):
        texts = texts_of(batch.column(1))
        for a, b in chunks(texts):
            yield _seeds(texts[a:b], min_words)[3]

    shared = repeated_hashes(narrow, hashes, filter_bits)

    def anchored(batch):
        """Places in a batch whose anchor occurs again: windows, their bounds per text, and for each place its text, first window, size, anchor and stretch."""
        texts = texts_of(batch.column(1))
        for a, b in chunks(texts):
            windows, at, cuts, anchors = _seeds(texts[a:b], min_words)
            if len(cuts):
                sizes = np.diff(cuts, append=len(windows))
                order = (np.arange(len(windows)) - np.repeat(cuts, sizes)).astype(np.uint64)
                stretch = np.add.reduceat(mix(windows + order * np.uint64(0x9E3779B97F4A7C15)), cuts)
                keep = np.flatnonzero(is_repeated(shared.value, anchors))
                doc = np.searchsorted(at, cuts[keep], side="right") - 1
                yield windows, at, doc, a, cuts[keep], sizes[keep], anchors[keep], stretch[keep]

    def stretches(batches):
        for batch in batches:
            for _, at, doc, a, cuts, sizes, anchors, stretch in anchored(batch):
                columns = [pa.array(anchors.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(cuts - at[doc]), pa.array(sizes)]
                yield pa.record_batch([batch.column(0).take(pa.array(doc + a)), *columns], names=[id_col, "anchor", "stretch", "start", "n"])

    found = narrow.mapInArrow(stretches, schema_with(docs, id_col, "anchor long, stretch long, start long, n long"))
    firsts = materialize(found.groupBy("anchor", "stretch").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id")))
    # A stretch known from an earlier document goes whole.
    known = firsts.where("first_id < last_id").select("stretch", "first_id")
    whole = found.select(id_col, "stretch", "start", "n").join(known, "stretch").where(F.col(id_col) > F.col("first_id")).select(id_col, "start", "n")

    # Where a stretch is new but its anchor has other surroundings too, single windows may still be known.
    def first_places(batch):
        yield np.repeat(mix(batch.column(0).to_numpy().view(np.uint64) ^ batch.column(1).to_numpy().view(np.uint64)), 2)

    varied = repeated_hashes(firsts.select("anchor"), lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]), filter_bits)
    new = repeated_hashes(firsts.select("stretch", F.xxhash64("first_id")), first_places, filter_bits)

    def open_windows(batch):
        """Windows to be compared one by one: their texts, starts and hashes."""
        keys = batch.column(2).to_numpy().view(np.uint64)
        for windows, at, doc, a, cuts, sizes, anchors, stretch in anchored(batch):
            keep = np.flatnonzero(is_repeated(varied.value, anchors) & is_repeated(new.value, mix(stretch ^ keys[doc + a])))
            lengths = sizes[keep]
            take = np.repeat(cuts[keep] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            doc = np.repeat(doc[keep], lengths)
            yield doc + a, take - at[doc], windows[take]

    again = repeated_hashes(narrow, lambda batch: (w for _, _, w in open_windows(batch)), filter_bits)

    def singles(batches):
        for batch in batches:
            for doc, start, window in open_windows(batch):
                keep = is_repeated(again.value, window)
                yield pa.record_batch([batch.column(0).take(pa.array(doc[keep])), pa.array(start[keep]), pa.array(window[keep].view(np.int64))], names=[id_col, "start", "window"])

    single = narrow.mapInArrow(singles, schema_with(docs, id_col, "start long, window long"))
    earliest = single.groupBy("window").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id")).where("first_id < last_id")
    single = single.join(earliest, "window").where(F.col(id_col) > F.col("first_id")).select(id_col, "start", F.lit(1).cast("long").alias("n"))
    repeated = whole.unionAll(single)
    span_id, spans = fresh(docs, "span_id"), fresh(docs, "repeat_spans")
    by_doc = materialize(repeated.groupBy(F.col(id_col).alias(span_id)).agg(F.collect_list(F.struct("start", "n")).alias(spans)))
    losers = repeated_hashes(by_doc.select(F.xxhash64(span_id)), lambda batch: iter([np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)]), filter_bits)

    @F.arrow_udf("boolean")
    def may_lose(keys: pa.Array) -> pa.Array:
        return pa.array(is_repeated(losers.value, keys.to_numpy().view(np.uint64)))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        texts, spans = texts_of(texts), spans.to_pylist()
        kept, n_words, n_removed = [], [], []
        for a, b in chunks(texts):
            h, bounds = hash_words(texts[a:b])
            windows, at = doc_grams(h, bounds, min_words)
            for i in range(b - a):
                n = int(bounds[i + 1] - bounds[i])
                own = windows[at[i] : at[i + 1]]
                change = np.zeros(n + 1, np.int64)
                again = np.ones(len(own), bool)
                again[np.unique(own, return_index=True)[1]] = False
                change[np.flatnonzero(again)] += 1
                change[np.flatnonzero(again) + min_words] -= 1
                for s in spans[a + i] or ():
                    change[s["start"]] += 1
                    change[s["start"] + s["n"] + min_words - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                n_words.append(n)
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(texts[a + i].split(), gone.tolist()) if not g]) if n_removed[-1] else None)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    done = fresh(docs, "passage_dedup")
    # Only texts that may lose words to another document are shuffled to meet their spans.
    some = may_lose(F.xxhash64(id_col))
    joined = docs.where(some).join(by_doc.hint("shuffle_hash"), F.col(id_col) == F.col(span_id), "left")
    others = docs.where(~some).select("*", F.lit(None).cast(by_doc.schema[span_id].dataType).alias(span_id), F.lit(None).cast(by_doc.schema[spans].dataType).alias(spans))
    out = joined.unionAll(others).withColumn(done, remove(text_col, spans))
    out = with_text(out, text_col, F.coalesce(F.col(done).text, F.col(text_col)))
    return out.withColumn(done, F.struct(F.col(done).n_words.alias("n_words"), F.col(done).n_removed.alias("n_removed"))).drop(span_id, spans)
