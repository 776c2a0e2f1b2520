"""From raw documents to training tokens: ``run`` applies ``STAGES`` in order to a folder's documents.

Each stage takes ``(spark, docs, folder)``. All but the last return the columns of documents. Every stage's result is
written to the shared folder of ``spark.checkpoint.dir`` and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import toxicity
from matchform.llm.byte_bpe import encode
from matchform.llm.decontamination import decontaminate
from matchform.llm.frames import fresh
from matchform.llm.jaccard_join import near_duplicates
from matchform.llm.line_dedup import dedup_lines
from matchform.llm.repeats import is_repeated, repeated_hashes
from matchform.session import materialize, new_run_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents whose probability of being toxic is ``TOXIC_FROM`` or more."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored, score = toxicity.score(docs, model)
    return scored.where(score < TOXIC_FROM).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps a line that several documents share in the first of them only. Documents left without text go."""
    out = dedup_lines(docs)
    emptied = (F.col("line_dedup.n_dropped") > 0) & (F.trim("text") == "")
    return out.where(~emptied).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group whose 5-word shingles are at least 0.8 similar.

    Rows are told apart by id and text: rows without an id, which come last in their group, and different texts under
    one id are documents of their own. Of rows that agree in both, one stays.
    """
    no_id = F.col("doc_id").isNull()
    digest = F.unhex(F.sha1(F.concat_ws("\0", no_id.cast("string"), F.col("doc_id").cast("string"), "text").cast("binary")))
    rows = docs.select(F.struct(no_id.alias("no_id"), "doc_id", digest.alias("digest")).alias("row"), "text")
    groups = materialize(near_duplicates(rows, id_col="row", words=5, percent=80).select("row.digest", F.col("component_id.digest").alias("first")))
    several = groups.groupBy("first").agg(F.count("*").alias("rows")).where("rows > 1").select("first")
    members = groups.join(several, "first", "left_semi").select("digest")

    def twice(batch: pa.RecordBatch):
        yield np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)

    grouped = repeated_hashes(members.select(F.xxhash64("digest")), twice)

    @F.arrow_udf("boolean")
    def in_group(keys: pa.Array) -> pa.Array:
        return pa.array(is_repeated(grouped.value, keys.to_numpy().view(np.uint64)))

    # Documents that stand alone stay where they are; only texts of groups are shuffled to choose one of each.
    key, flag = fresh(docs, "digest"), fresh(docs, "in_group")
    marked = docs.withColumn(key, digest).withColumn(flag, in_group(F.xxhash64(key)))
    first = groups.where("digest = first").select(F.col("digest").alias(key)).distinct()
    chosen = marked.where(F.col(flag)).join(first, key, "left_semi").dropDuplicates([key])
    return marked.where(~F.col(flag)).unionByName(chosen.select(marked.columns)).select(docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts 10-word passages of benchmark items out of the texts."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE token ids of every document."""
    return encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmarks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents under ``folder`` that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
