"""Flatten transcript API responses continuously, and read each video's latest fetch.

The stream keeps no state. Each micro-batch writes the cues of its responses,
one row per video, into a new attempt folder of that batch, then records the
attempt in a commit table. A batch run again after a failure writes a new
attempt and nothing is overwritten; since a replayed batch has the same
content, readers use one committed attempt per batch. The checkpoint makes a
restart resume after the last batch the stream committed.

Which fetch of a video is the latest is decided when the cues are read, so
responses may arrive late, repeatedly and in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkshelf.functions.responses import cues, parse_response
from talkshelf.operators.dedup import latest_per_key
from talkshelf.sources.storage import read_if_stored


FETCHES = "interalId string, fetched_at timestamp, body string, cues array<struct<time:string,text:string>>, batch long, attempt string"


def fetches(responses: DataFrame) -> DataFrame:
    """``(interalId, fetched_at, body, cues)`` of the latest of these responses per video."""
    latest = latest_per_key(responses.select("interalId", "fetched_at", "body"), "interalId", "fetched_at", "body")
    return latest.withColumn("cues", cues(parse_response(F.col("body"))))


def start_harvest_stream(
    responses: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start flattening the response stream into ``output_path/batch=<id>`` folders."""
    out = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        fetches(batch).write.parquet(f"{out}/fetches/batch={batch_id}/attempt={attempt}")
        commit = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
        commit.write.parquet(f"{out}/commits/batch={batch_id}/attempt={attempt}")

    writer = responses.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_cues(spark: SparkSession, output_path: str) -> DataFrame:
    """``(interalId, time, text)``: the cues of each id's latest response so far.

    Of fetches at the same time the one with the greatest body counts. The time
    alone decides first, so bodies and cues of older fetches are never moved.
    """
    out = output_path.rstrip("/")
    commits = read_if_stored(spark, f"{out}/commits", "batch long, attempt string")
    if commits is None:
        return spark.createDataFrame([], "interalId string, time string, text string")
    chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    committed = spark.read.schema(FETCHES).parquet(f"{out}/fetches").join(chosen, ["batch", "attempt"])
    newest = committed.groupBy("interalId").agg(F.max("fetched_at").alias("fetched_at"))
    latest = committed.join(newest, ["interalId", "fetched_at"]).groupBy("interalId").agg(F.max_by("cues", "body").alias("cues"))
    return latest.select("interalId", F.inline("cues"))
