"""Words of document texts as arrays of 64-bit hashes, computed about a megabyte at a time.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only, and a word is a run of bytes
outside a separator set. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: ASCII white space, and everything in ASCII that is neither a letter nor a digit.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
NON_ALNUM = bytes(i for i in range(128) if not chr(i).isalnum())

CHUNK_BYTES = 1 << 20
_LONG_WORD = 64
_MASKS = np.array([(1 << (8 * i)) - 1 for i in range(8)] + [2**64 - 1], dtype=np.uint64)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``limit`` bytes (one text may hold more)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(texts: list[bytes], separators: bytes = BLANKS, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's bounds in that array (n + 1 values)."""
    joined = b" ".join([*texts, b" " * 8])
    if lower:
        joined = joined.lower()
    data = np.frombuffer(joined, np.uint8)
    table = np.ones(256, np.int8)
    table[list(separators)] = 0
    edges = np.diff(table[data], prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = ends - starts
    eight = np.ndarray((len(data) - 7,), "<u8", joined, strides=(1,))
    h = mix(eight[starts] & _MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64)
    more, at = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(more):
        h[more] = mix(h[more] ^ (eight[starts[more] + at] & _MASKS[np.minimum(lengths[more] - at, 8)]))
        at += 8
        more = more[lengths[more] > at]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        h[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : ends[i]])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return h, np.searchsorted(starts, offsets)


def hash_grams(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values of ``h`` (``len(h) - n + 1`` values)."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out, have, span, power = None, 0, 1, h
    while True:
        if n & span:
            if out is None:
                out, have = power, span
            else:
                m = len(h) - have - span + 1
                out, have = mix(out[:m] * np.uint64(0x9E3779B97F4A7C15) + power[have : have + m]), have + span
        if have == n:
            return out
        power = mix(power[:-span] * np.uint64(0xD6E8FEB86659FD93) + power[span:])
        span *= 2


def doc_grams(h: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams that stay within one text: their hashes, and each text's bounds in that array."""
    grams = hash_grams(h, n)
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    take = np.repeat(bounds[:-1] - out[:-1], counts) + np.arange(out[-1])
    return grams[take], out
