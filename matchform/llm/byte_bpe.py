"""Byte-level BPE: texts to token ids and back, by the merge ranks of a public vocabulary.

A segment tree over a piece's byte positions keeps the smallest pair rank, leftmost first. Each merge then changes
three leaves, so a piece of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matchform.llm.frames import schema_with
from matchform.llm.words import chunks, texts_of

#: The split pattern that belongs to the rank files; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Segments whose ids a task remembers at a time.
REMEMBERED = 300_000
_NONE = 1 << 62
_split = regex.compile(PATTERN).findall
_INNER_SPACE = re.compile(r"\s (?!\S)").search


def segments(text: str) -> list[str]:
    """Cuts before single spaces: stretches that the split pattern treats alike with or without their neighbours.

    A space after white space, and not before a word, belongs to the piece before it; such a text is split by the
    pattern itself.
    """
    if _INNER_SPACE(text):
        return _split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks (default: ``RANK_FILE`` in $TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class Merges:
    """The vocabulary as arrays: which pairs of tokens join, and into what. A token's id is its rank."""

    ranks: dict[bytes, int]
    vocabulary: list[bytes]
    pairs: np.ndarray
    joined: np.ndarray
    bytes: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        vocabulary, pairs = [b""] * (max(ranks.values()) + 1), {}
        for token, rank in ranks.items():
            vocabulary[rank] = token
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = sorted(pairs)
        single = [ranks[i.to_bytes()] for i in range(256)]
        return cls(ranks, vocabulary, np.array(keys, np.int64), np.array([pairs[k] for k in keys], np.int64), np.array(single, np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joined pairs; ``_NONE`` where the pair is no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], _NONE)


def encode_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Packed token ids of each piece: join its adjacent pair of lowest rank, leftmost first, until no pair is a token.

    Pieces of similar length go through their merges side by side, one row and one tree each.
    """
    out: list[bytes] = [b""] * len(pieces)
    by_size: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        if piece in merges.ranks:
            out[i] = merges.ranks[piece].to_bytes(4, "little")
        elif piece:
            by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
    for size, rows in by_size.items():
        step = max(1, (1 << 15) // size)
        for lo in range(0, len(rows), step):
            part = rows[lo : lo + step]
            ids, live = _merge([pieces[i] for i in part], size, merges)
            packed = ids[live].astype("<u4").tobytes()
            ends = (4 * np.cumsum(live.sum(1))).tolist()
            for i, a, b in zip(part, [0, *ends], ends):
                out[i] = packed[a:b]
    return out


def _merge(pieces: list[bytes], size: int, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids by byte position, and the mask of positions where a token still starts, one row for each piece."""
    n = np.array([len(p) for p in pieces])
    ids = merges.bytes[np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(-1, size)]
    place = np.arange(size)
    live = place < n[:, None]
    after = np.tile(np.arange(1, size + 2), (len(pieces), 1))
    before = np.tile(np.arange(-1, size), (len(pieces), 1))
    # A leaf holds rank * size + position of the pair that starts there, so the root names the leftmost lowest pair.
    tree = np.full((len(pieces), 2 * size), _NONE)
    first = merges.rank(ids[:, :-1], ids[:, 1:])
    tree[:, size:-1] = np.where((first < _NONE) & live[:, 1:], first * size + place[:-1], _NONE)
    width = size
    while width > 1:
        tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
        width //= 2

    def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node, width = at + size, size
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node, width = node >> 1, width >> 1
            tree[rows, node] = value

    def pair(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        rank = merges.rank(ids[rows, left], ids[rows, np.minimum(right, size - 1)])
        put(rows, left, np.where((rank < _NONE) & (right < n[rows]), rank * size + left, _NONE))

    rows = np.arange(len(pieces))
    while len(rows := rows[tree[rows, 1] < _NONE]):
        top = tree[rows, 1]
        left = top & (size - 1)
        right = after[rows, left]
        end = after[rows, right]
        ids[rows, left] = top // size
        live[rows, right] = False
        after[rows, left], before[rows, end] = end, left
        put(rows, right, np.full(len(rows), _NONE))
        pair(rows, left, end)
        inner = left > 0
        pair(rows[inner], before[rows, left][inner], left[inner])
    return ids, live


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, decode: bool = False) -> DataFrame:
    """One row for each document: the id, ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    With ``decode``, ``decoded`` holds the bytes that the ids stand for. There are no special tokens: their strings are
    ordinary text. Null and empty texts have no tokens. Repeated rows are encoded alike; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(Merges.of(load_ranks(ranks_path))).values()))

    def run(batches):
        merges, known = Merges(*shared.value), {}
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, b in chunks(texts):
                cut = [segments(text.decode("utf-8")) for text in texts[a:b]]
                if len(known) > REMEMBERED:
                    known.clear()
                new = {x: _split(x) for x in set().union(*cut) - known.keys()}
                pieces = [*set().union(*new.values())]
                ids = dict(zip(pieces, encode_pieces([p.encode() for p in pieces], merges)))
                known.update((x, b"".join(map(ids.__getitem__, own))) for x, own in new.items())
                packed = [b"".join(map(known.__getitem__, own)) for own in cut]
                if decode:
                    token = merges.vocabulary.__getitem__
                    decoded = [b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in packed]
                columns = [batch.column(0).slice(a, b - a), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())]
                yield pa.record_batch(columns + ([pa.array(decoded, pa.binary())] if decode else []), names=names)

    schema = schema_with(docs, id_col, "n_tokens long, token_ids binary" + ", decoded binary" * decode)
    names = schema.names
    return docs.select(id_col, text_col).mapInArrow(run, schema)
