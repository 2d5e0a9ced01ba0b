"""Streaming jobs: the final result equals the batch result, across a restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from talkshelf.jobs.tables import Tables
from talkshelf.plans.harvest import flatten_responses, latest_responses
from talkshelf.schemas import RESPONSES_SCHEMA
from talkshelf.streaming.harvest import current_cues, start_harvest_stream
from tests.conftest import bag, data_dir


def test_response_stream_keeps_each_videos_latest_fetch(spark, scratch):
    tables = data_dir("odd")
    responses = Tables(spark, tables).responses()
    inbox = scratch + "/inbox"
    ranked = responses.withColumn("r", F.rank().over(Window.partitionBy("interalId").orderBy("fetched_at")))
    # Later fetches arrive first; the earliest ones arrive after a restart.
    ranked.where("r > 1").drop("r").write.parquet(inbox + "/a")

    def run():
        stream = spark.readStream.schema(RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox + "/*")
        q = start_harvest_stream(stream, scratch + "/out", scratch + "/ck", {"availableNow": True})
        q.awaitTermination()

    run()
    ranked.where("r = 1").drop("r").write.parquet(inbox + "/b")
    responses.limit(5).write.parquet(inbox + "/c")
    run()
    expected = flatten_responses(latest_responses(responses)).select("interalId", "time", "text")
    assert bag(current_cues(spark, scratch + "/out").collect()) == bag(expected.collect())
