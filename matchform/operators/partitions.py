"""How many parts wide player rows are shuffled into.

Each part is sorted in one task. With a fixed number of parts, large tables fill a task's memory and are
written to disk again while they are sorted; so the number follows the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows worth a task of their own while cores are idle, rows that a task sorts well within its memory (about 400
#: bytes each), and the most it should get.
FEW_ROWS = 10_000
ROWS = 250_000
MOST_ROWS = 1_000_000
#: Up to this many parts, map tasks write each part straight to its file and need no memory for sorting.
DIRECT_PARTS = 200


def parts_for(spark: SparkSession, rows: int) -> int:
    """Parts for so many player rows. Few rows make no more parts than there are cores."""
    few, usual, least = (-(-rows // n) for n in (FEW_ROWS, ROWS, MOST_ROWS))
    return max(1, min(few, spark.sparkContext.defaultParallelism), min(usual, DIRECT_PARTS), least)


def by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with equal keys in one part, in ``partitions`` parts or the session's number."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
