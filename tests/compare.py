"""Comparison of a Spark result with a DuckDB reference result, as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "cities", "distance_responses", "teams", "name_aliases", "player_lines", "boxscore_pages",
    "scoreboard_pages", "odds_lines",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, digits: int = 6):
    """Returns a list of problems (empty when equal up to ``digits`` decimals)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
        return problems
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)]
    if only_a or only_b:
        problems.append(f"{len(only_a)} spark-only rows, e.g. {only_a[:2]}")
        problems.append(f"{len(only_b)} reference-only rows, e.g. {only_b[:2]}")
    return problems
