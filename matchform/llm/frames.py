"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, id_col: str, rest: str) -> StructType:
    """The id column as it is in ``df``, then the columns of the DDL string ``rest``."""
    return StructType([StructField(id_col, df.schema[id_col].dataType), *StructType.fromDDL(rest).fields])


def with_text(df: DataFrame, text_col: str, text) -> DataFrame:
    """``df`` with its text replaced, and ``n_chars``, where there is one, counted anew."""
    kind = dict(df.dtypes).get("n_chars")
    new = df.withColumn(text_col, text)
    return new.withColumn("n_chars", F.length(text_col).cast(kind)) if kind else new
