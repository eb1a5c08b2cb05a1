"""Stream that keeps English transcripts current as caption segments land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidstack.session import scratch_path
from vidstack.sources import landing
from vidstack.sources.tables import TRANSCRIPT_SEGMENTS
from vidstack.streaming.common import (
    read_keyed_log, read_log, run_until_caught_up, table_stream, write_batch, write_keyed_batch,
)

_TRANSCRIPT = "video_id string, transcript string, n_segments bigint"


def read_current_transcripts(spark: SparkSession, out: str) -> DataFrame:
    """Each video's transcript from the newest batch that rebuilt it."""
    log = read_log(spark, f"{out}/transcript_log", StructType.fromDDL(_TRANSCRIPT + ", batch_id long"))
    best = log.groupBy("video_id").agg(F.max(F.struct("batch_id", "transcript", "n_segments")).alias("_b"))
    return best.select("video_id", "_b.transcript", "_b.n_segments")


def stream_assemble_transcripts(spark: SparkSession, root: str, out: str | None = None,
                                lang: str = "en", max_files_per_trigger: int | None = None) -> DataFrame:
    """Land segments of one language exactly once and rebuild touched transcripts.

    A micro-batch appends its segments to a log bucketed by a hash of the
    video id, then reassembles only the videos it touched, reading only their
    buckets (copies of a segment collapse there), so a late segment is placed
    by its pos.  A replayed batch only adds identical copies; the checkpoint
    records what was read.
    """
    target = out or scratch_path(spark, "stream-transcripts")
    stream = table_stream(spark, root, "transcript_segments", max_files_per_trigger)
    kept = stream.where((F.col("lang") == lang) & F.col("text").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            buckets = write_keyed_batch(rows, f"{target}/segment_log", batch_id, "video_id")
            if not buckets:
                return
            log = read_keyed_log(spark, f"{target}/segment_log", TRANSCRIPT_SEGMENTS, buckets)
            touched = rows.select("video_id").distinct()
            rebuilt = landing.assemble_transcripts(log.join(touched, "video_id", "left_semi"), lang)
            write_batch(rebuilt, f"{target}/transcript_log", batch_id)
        finally:
            rows.unpersist()

    q = (kept.writeStream.foreachBatch(sink).option("checkpointLocation", f"{target}/_checkpoints/segments")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_current_transcripts(spark, target)
