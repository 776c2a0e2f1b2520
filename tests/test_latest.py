"""Latest-row choice by aggregation against a brute-force pick on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from matchform.operators.latest import first_per_key, latest_per_key


def _rows(seed: int = 7, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        # One hot key holds a third of the rows; a null key and null times are mixed in.
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randrange(30)}")
        at = None if i % 23 == 0 else base + dt.timedelta(seconds=rng.randrange(10**6), microseconds=rng.randrange(10**6))
        rows.append((key, at, f"p{rng.randrange(5)}", rng.randrange(3), i))
    return rows


def test_latest_per_key_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, at timestamp, page string, block int, payload int")
    got = {r.key: (r.at, r.payload) for r in latest_per_key(df, ["key"], "at").collect()}
    want = {}
    for key, at, _, _, payload in rows:
        best = want.get(key)
        if best is None or (best[0] is None and at is not None) or (at is not None and best[0] is not None and at > best[0]):
            want[key] = (at, payload)
    assert got == want


def test_first_per_key_breaks_ties_in_order(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "key string, at timestamp, page string, block int, payload int")
    order = F.struct(F.col("at").isNull(), -F.unix_micros("at"), F.col("page"), F.col("block"), F.col("payload"))
    got = {r.key: r.payload for r in first_per_key(df, ["key"], order).collect()}

    def rank(r):
        at = r[1]
        return (at is None, -(at.timestamp()) if at else 0.0, r[2], r[3], r[4])

    want = {}
    for r in sorted(rows, key=rank):
        want.setdefault(r[0], r[4])
    assert got == want
    assert first_per_key(df, ["key"], order).columns == df.columns
