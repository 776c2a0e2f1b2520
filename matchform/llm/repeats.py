"""Which hashes does the corpus hold more than once? Two Bloom filters built by all tasks together.

A first filter marks hashes seen once and a second those seen again. Tasks send only slot numbers
(two bytes per hash), each slice of the filters is put together in one place in bounded memory, and
the second filter comes back as one bit array of bounded size. It never misses a repeated hash; a hash
that shares its slot with another may be reported too, so callers confirm what it lets through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Slots of the filters as a power of two. 2**28 slots make a 32 MB array in each worker. About four slots
#: per distinct hash keep false reports rare; fuller filters only let more rows through to the exact step.
FILTER_BITS = 28
_SLICE_BITS = 16
_SLICE_SCHEMA = "slice int, once binary, again binary"
#: The finished filter is halved while at most one slot in this many is marked.
_SLOTS_PER_MARK = 16
#: For each byte of a filter, the four bits left when neighbouring slots become one.
_HALVED = np.packbits(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).reshape(256, 4, 2).any(2), axis=1)[:, 0] >> 4


def _fold(table: np.ndarray) -> np.ndarray:
    """The smallest filter that still tells most hashes apart; every marked hash stays marked."""
    marks = int(np.bitwise_count(table).sum(dtype=np.int64))
    while len(table) > 1024 and 2 * _SLOTS_PER_MARK * marks <= 8 * len(table):
        table = _HALVED[table[::2]] << 4 | _HALVED[table[1::2]]
        marks = int(np.bitwise_count(table).sum(dtype=np.int64))
    return table


def repeated_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS) -> Broadcast:
    """The second filter, for ``is_repeated``. ``hashes`` yields uint64 arrays for a batch of ``df``."""

    def slots(batches):
        for batch in batches:
            for h in hashes(batch):
                found, counts = np.unique(h >> np.uint64(64 - bits), return_counts=True)
                part, low = (found >> np.uint64(_SLICE_BITS)).astype(np.int32), found.astype("<u2")
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                ends = [*cuts[1:], len(part)]
                again = counts > 1
                yield pa.record_batch(
                    [
                        pa.array(part[cuts], pa.int32()),
                        pa.array([low[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                        pa.array([low[a:b][again[a:b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    ],
                    names=["slice", "once", "again"],
                )

    def merge(batches):
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                counts = seen.setdefault(part, np.zeros(1 << _SLICE_BITS, np.uint8))
                slot = np.frombuffer(once, "<u2")
                counts[slot] = np.minimum(counts[slot] + 1, 2)
                counts[np.frombuffer(again, "<u2")] = 2
        for part, counts in seen.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], names=["slice", "bits"])

    rows = df.mapInArrow(slots, _SLICE_SCHEMA).repartition("slice").mapInArrow(merge, "slice int, bits binary").toArrow()
    table = np.zeros((1 << (bits - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), np.uint8)
    for part, packed in zip(rows["slice"].to_pylist(), rows["bits"].to_pylist()):
        table[part] = np.frombuffer(packed, np.uint8)
    return df.sparkSession.sparkContext.broadcast(_fold(table.reshape(-1)))


def is_repeated(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Mask of the hashes that the corpus may hold more than once. ``table`` is the broadcast's value."""
    slot = h >> np.uint64(64 - (len(table).bit_length() + 2))
    return (table[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 == 1
