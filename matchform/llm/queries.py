"""Published queries over the ``documents`` table of a folder, each the digest of one operator's full result.

Every function takes ``(spark, folder)`` and reads whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import toxicity
from matchform.llm.byte_bpe import encode
from matchform.llm.decontamination import decontaminate
from matchform.llm.jaccard_join import near_duplicates
from matchform.llm.licenses import scan_licenses
from matchform.llm.line_dedup import dedup_lines
from matchform.llm.minhash import minhash_duplicates
from matchform.llm.quality import score_quality
from matchform.llm.substring_dedup import dedup_passages


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines shared between documents stay in the first one only."""
    out = dedup_lines(_documents(spark, folder), min_chars=10)
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return out.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", kept.alias("kept_sha256"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once 20-word passages stay only where they occur first."""
    out = dedup_passages(_documents(spark, folder), min_words=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return out.select("doc_id", "passage_dedup.n_words", "passage_dedup.n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to: 4-word shingles, similarity 0.85."""
    return near_duplicates(_documents(spark, folder), words=4, percent=85)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    out = encode(_documents(spark, folder), decode=True)
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and which items these are."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    out = decontaminate(_documents(spark, folder), items, size=10).select("doc_id", "contamination.*")
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic. A third of the documents, by id, is held out of training."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    out, score = toxicity.score(docs, toxicity.fit(docs, labels))
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    out = scan_licenses(_documents(spark, folder))
    found = F.col("licenses")
    return out.select(
        "doc_id", found.n_words.alias("n_words"), F.size(found.phrase_starts).cast("long").alias("n_base"),
        F.array_min(found.phrase_starts).alias("first_word"), F.array_max(found.phrase_starts).alias("last_word"),
        F.array_join(found.phrase_labels, ",").alias("base_labels"), F.array_join(found.labels, ",").alias("labels"), found.score.alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text, and whether to keep it."""
    out, score = score_quality(_documents(spark, folder))
    return out.select("doc_id", score.alias("score"), (score >= 0.5).alias("keep"))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document by MinHash (2-word shingles, similarity 0.8), and whether it is the one to keep."""
    out = minhash_duplicates(_documents(spark, folder), words=2, percent=80)
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
