"""Finds credentials in texts: long unbroken strings and values assigned to names such as ``password``, sorted by a
random forest into secrets and harmless look-alikes.

The forest judges a candidate's length, changes between kinds of characters, how much of it is dictionary words, the
words before it and the path it came from. It learns from labelled findings. Everything runs as Spark expressions and
Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

#: A long candidate: an unbroken string of 20 or more characters, with the padding of base64.
LONG = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+={0,2})"
#: Characters before a candidate that are read with it.
CONTEXT_CHARS = 40
#: Words that often make up harmless long strings, and words that announce a secret.
DICTIONARY = "able|active|address|and|application|build|cache|class|client|config|content|core|data|default|document|error|file|for|function|image|index|ing|item|lib|license|list|main|manager|message|model|name|number|object|option|page|path|public|request|response|server|service|source|state|string|system|table|test|text|the|tion|type|update|user|util|value|version|with"
ANNOUNCES = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|auth|bearer|private)"
#: An announcing word, an assignment and an opening quote; then the value up to the closing quote or white space.
ASSIGNED = (
    r"((?=[abcpstABCPST])" + ANNOUNCES.replace("(?i)(", "(?i:") + r"[\w.-]{0,40}(?: key)?[\"'\])]{0,2}\s{0,9}(?::=|=>|=|:)\s{0,9}(?i:(?:basic|bearer)\s)?[\"']?)"
    r"((?<=\")(?:[^\"\\\n]++|\\.){1,500}+|(?<=')(?:[^'\\\n]++|\\.){1,500}+|(?<![\"'])[^\s\"']\S*?(?=[,;.]?(?:\s|$)))"
)
CANDIDATE = f"{ASSIGNED}|{LONG}"
EXPLAINS = r"(?i)(commit|sha\d*|md5|checksum|hash|digest|revision|uuid|etag|build|version)"
STANDS_IN = r"(?i)(^\$|[({\[<]\S*[)}\]>]|\*{3}|x{4}|your|example|sample|dummy|change.?me|placeholder|^(none|null|true|false|required|optional|string|str)$)"
FEATURES = ["length", "changes", "digits", "capitals", "symbols", "hexadecimal", "dictionary", "stands_in", "announced", "explained", "assigned", "quoted", "test_path"]


def with_features(found: DataFrame, path_col: str | None = None) -> DataFrame:
    """Adds the numbers in ``FEATURES`` to rows that hold a ``candidate`` and its ``context``."""
    value, before = F.col("candidate"), F.col("context")
    length = F.length(value).cast("double")
    known = F.regexp_replace(F.lower(value), DICTIONARY, "")
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")

    def flag(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    return found.withColumns({
        "length": length,
        "changes": F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[0-9])[^0-9]|(?<=[A-Z])[^A-Z]")) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "symbols": F.regexp_count(value, F.lit(r"[^A-Za-z0-9\s]")) / length,
        "hexadecimal": flag(value, "^[0-9a-fA-F]+$"),
        "dictionary": 1 - F.length(known) / length,
        "stands_in": flag(value, STANDS_IN),
        "announced": flag(before, ANNOUNCES),
        "explained": flag(before, EXPLAINS),
        "assigned": flag(before, r"[=:]\s*[\"']?$"),
        "quoted": flag(before, r"[\"']$"),
        "test_path": flag(path, r"(?i)(test|example|sample|fixture|mock)"),
    })


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each candidate of each text: the text's other columns, ``context`` and ``candidate``.

    Texts are read once: candidates are put between two control characters, at which the text is then cut.
    """
    keep = [c for c in docs.columns if c not in {text_col, "context", "candidate", *FEATURES}]
    marked = F.regexp_replace(F.translate(text_col, "\x01\x02", "  "), CANDIDATE, "$1\x01$2$3\x02")
    parts = docs.where(F.col(text_col).rlike(CANDIDATE)).select(*keep, F.split(marked, "\x01").alias("context"))

    def pair(part: Column, i: Column) -> Column:
        before = F.substring_index(F.get("context", i), "\x02", -1)
        return F.struct(F.right(before, F.lit(CONTEXT_CHARS)).alias("context"), F.substring_index(part, "\x02", 1).alias("candidate"))

    return parts.select(*keep, F.inline(F.transform(F.slice("context", F.lit(2), F.size("context")), pair)))


def train(findings: DataFrame, path_col: str | None = None, label_col: str = "is_secret", trees: int = 30) -> PipelineModel:
    """Fits the forest to findings: texts ``match`` labelled 1 (secret) or 0. Rows without either, or without a candidate, are left out."""
    columns = ["match", label_col] + ([path_col] if path_col else [])
    found = candidates(findings.where(F.col(label_col).isin(0, 1)).select(*columns), "match")
    forest = RandomForestClassifier(featuresCol="found", labelCol=label_col, numTrees=trees, maxDepth=6, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="found"), forest]).fit(materialize(with_features(found, path_col).select(*FEATURES, label_col)))


def scan_secrets(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate with its ``probability`` of being a secret: the id, the candidate, and the words before it.

    Null and empty texts, and texts without candidates, give no rows; repeated rows give repeated findings.
    """
    columns = [id_col, text_col] + ([path_col] if path_col else [])
    return judge(candidates(docs.select(*dict.fromkeys(columns)), text_col), model, id_col, path_col)


def judge(found: DataFrame, model: PipelineModel, id_col: str = "doc_id", path_col: str | None = None) -> DataFrame:
    """The ``probability`` of being a secret for each row that ``candidates`` returned."""
    scored = model.transform(with_features(found, path_col))
    return scored.select(id_col, "candidate", "context", vector_to_array("probability")[1].alias("probability"))
