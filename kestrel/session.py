"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kestrel job assumes: adaptive execution (coalescing, skew-join splitting,
# runtime broadcast), UTC for timestamp parsing, and Arrow for the Pandas paths.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "kestrel.output.dir"


def local_session(cores: int | str = 8, shuffle_partitions: int | None = None,
                  app_name: str = "kestrel") -> SparkSession:
    """Build (or reuse) a local session with kestrel's defaults (``cores`` may be ``"*"``)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    parts = shuffle_partitions or (cores if isinstance(cores, int) else 8)
    builder = builder.config("spark.sql.shuffle.partitions", str(parts))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder for job outputs and lineage cuts.

    Uses ``kestrel.output.dir`` when the session names one, else the session's checkpoint
    folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). A cluster
    session without either is an error: a machine-local folder would lose data when an
    executor goes away. Only a local-mode session, where one machine is the whole cluster,
    gets a fresh temporary folder.
    """
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/kestrel-output"
    if spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so its temporary folder is visible to every
        # task; remember it on the session so later jobs share it.
        path = tempfile.mkdtemp(prefix="kestrel-output-")
        spark.conf.set(OUTPUT_DIR_CONF, path)
        return path
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir or kestrel.output.dir on the session")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder.

    Every run writes into its own folder, so no job ever overwrites or deletes output that
    an earlier run (or anyone else) left behind.
    """
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` once in the shared folder and continue from the stored copy.

    Used where later steps read the same rows more than once and must see exactly the same
    values (for example a partition id assigned by a sampled range partitioner). Uses a
    reliable checkpoint when the session has a checkpoint folder, otherwise a Parquet table
    under :func:`shared_dir`. Never a local checkpoint: lost executors must not lose it.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_dir(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
