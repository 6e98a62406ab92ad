"""Running term counts: per-tag totals kept current as batches of post files arrive.

Post lines (``batch_id, file_name, line_no, line, fetched_at``) land as Parquet files in a
folder. The stream parses them like the batch job (lenient), counts matching tokens per
``(tag, term)`` and keeps the totals in checkpointed aggregation state. The state is
``tags x terms``, so it stays small however many posts arrive and needs no watermark.

Each micro-batch writes the complete totals to a new folder ``<output>/epoch=<n>/<attempt>``.
Spark replays an uncommitted batch under the same epoch number after a stop or a lost
executor, and a replay recomputes the same complete totals, so a restart neither loses
nor double-counts a batch; readers take the newest epoch with a finished attempt. Nothing
already written is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.terms import TERMS, daily_term_counts, term_counts
from kestrel.sources.posts import parse_posts
from kestrel.tables import SCHEMAS

EPOCH_PREFIX = "epoch="
TOTALS_SCHEMA = "tag STRING, term STRING, n BIGINT"
DAILY_SCHEMA = "tag STRING, day DATE, posts BIGINT, win BIGINT, lose BIGINT"


def read_post_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of post lines from Parquet files landing in ``source_dir``, oldest first."""
    return (spark.readStream.schema(SCHEMAS["post_lines"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def running_counts(post_lines: DataFrame, terms=TERMS) -> DataFrame:
    """The streaming aggregation: ``tag, term, n`` over everything seen so far."""
    return term_counts(parse_posts(post_lines, "lenient"), terms)


def running_days(post_lines: DataFrame, terms=TERMS) -> DataFrame:
    """The streaming aggregation by day of writing. A late post corrects the day it belongs to,
    so all days stay in the state: tags times days."""
    return daily_term_counts(parse_posts(post_lines, "lenient"), terms)


def start(post_lines: DataFrame, checkpoint_dir: str, output_dir: str, terms=TERMS,
          available_now: bool = True, processing_time: str | None = None, count=running_counts) -> StreamingQuery:
    """Start the running count (or ``count=running_days``); every epoch writes the complete totals.

    ``available_now`` processes what has landed and stops (a scheduled, restartable job);
    otherwise the query runs continuously with ``processing_time`` triggers.
    """
    def emit(totals: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        totals.write.parquet(f"{output_dir}/{EPOCH_PREFIX}{epoch_id:012d}/attempt-{attempt}")

    writer = (count(post_lines, terms).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(emit))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_totals(spark: SparkSession, output_dir: str, schema: str = TOTALS_SCHEMA) -> DataFrame:
    """The totals of the newest epoch that has a finished attempt (attempts of one epoch
    hold the same totals, so any finished one will do)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    root = hpath(output_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted((st.getPath().getName() for st in fs.listStatus(root)
                     if st.getPath().getName().startswith(EPOCH_PREFIX)), reverse=True)
    for epoch in epochs:
        for st in fs.listStatus(hpath(root, epoch)):
            if fs.exists(hpath(st.getPath(), "_SUCCESS")):
                return spark.read.schema(schema).parquet(st.getPath().toString())
    return spark.createDataFrame([], schema)
