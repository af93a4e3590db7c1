"""Session settings and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this package at any scale: adaptive execution
# coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings the record typing needs, applied to any session a job runs in. A
# layout types 10 to 84 fields through a stack of projections with one alias per
# field; the optimizer's constraint propagation substitutes every alias into every
# inferred constraint, which grows combinatorially with that many aliases and
# never finishes planning. The typing plans have no filter that constraint
# inference could sharpen, so switching it off loses nothing.
# Lines and typed rows are written to a folder for each record type or verdict. With
# a writer open for each folder, a task need not sort (and hold) its rows first.
# The JVM interprets methods of more than 8,000 bytes, and one generated for a layout's typing is larger. With
# this limit Spark generates smaller ones for it, which are compiled.
REQUIRED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def small_tasks(spark: SparkSession) -> dict[str, str]:
    """Settings that keep the memory of a task from growing with the tables.

    Adaptive execution joins small partitions of a shuffle but splits none that a window needs whole, so there must be
    many at first. Typed lines take many times the room of stored ones and are sorted by the task that reads them, so
    it reads less at a time than Spark's 128 MB.
    """
    return {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))),
            "spark.sql.files.maxPartitionBytes": "32MB"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of this package relies on."""
    for k, v in small_tasks(spark).items():
        if spark.conf.get(k, None) is None:  # a session may have its own
            spark.conf.set(k, v)
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app: str = "furrow", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session for command-line runs and tests (the UI stays off)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, *, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A single-machine (``local``)
    session without it gets a fresh scratch folder as its checkpoint folder,
    since there every executor shares the local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table of a table folder (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(lines: DataFrame) -> DataFrame:
    """Deal record lines to tasks of a similar size, whose number grows with the lines.

    A line table may be stored as a single row group, which one task reads, and a line takes many times as much
    memory typed as stored. Adaptive execution sets the number of tasks. Lines are dealt by their place, since
    dealing them in turns would first sort all lines that a task reads.
    """
    return lines.hint("rebalance", "file_name", "line_number")
