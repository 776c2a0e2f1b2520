"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "matchform") -> SparkSession:
    """A local session with the settings the library expects (tests and command-line runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's checkpoint folder.

    On a cluster the folder must be set (``spark.checkpoint.dir``) to shared storage. Only a
    local session without one gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchform-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    import uuid

    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Writes ``df`` to the session's checkpoint folder and returns it with a short lineage.

    Jobs that read one expensive intermediate many times (model fitting, repeated scoring)
    cut the plan here; a lost executor re-reads the written files instead of recomputing.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Writes ``df`` as Parquet to a new folder in the work folder and reads it back.

    For loops of many steps: a checkpoint still carries the constraints that the optimizer found in earlier steps, whose
    number can double with every step. Files carry none.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
