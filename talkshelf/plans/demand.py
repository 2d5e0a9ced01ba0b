"""What viewers ask for: lookups per talk and day, and transcripts asked for in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions.requests import with_parsed_request
from talkshelf.operators.dedup import one_per_key
from talkshelf.plans.lookups import TRANSCRIPT_ROUTE, WATCH_NEXT_ROUTE


def valid_lookups(requests: DataFrame) -> DataFrame:
    """``(id, day, route)`` of every distinct valid request; ``day`` is the UTC date of its arrival."""
    asked = requests.where(F.col("route").isin(WATCH_NEXT_ROUTE, TRANSCRIPT_ROUTE))
    parsed = one_per_key(with_parsed_request(asked.select("request_id", "received_at", "route", "body")), "request_id").where("error is null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return parsed.select("id", day.alias("day"), "route")


def popular_talks(requests: DataFrame) -> DataFrame:
    """``(id, day, n_lookups, n_watch_next, n_transcripts)`` for every id asked for on a day."""
    of_route = lambda route: F.count(F.when(F.col("route") == route, True))
    counts = [F.count(F.lit(1)).alias("n_lookups"), of_route(WATCH_NEXT_ROUTE).alias("n_watch_next"), of_route(TRANSCRIPT_ROUTE).alias("n_transcripts")]
    return valid_lookups(requests).groupBy("id", "day").agg(*counts)


def missing_transcripts(requests: DataFrame, talks: DataFrame, details: DataFrame, cues: DataFrame, done: DataFrame) -> DataFrame:
    """``(id, slug, interalId, n_lookups, attempted, priority)`` of talks whose transcript is asked for and missing.

    ``attempted`` tells whether the harvester has had the slug already and would
    skip it. ``priority`` is 1 plus the number of rows asked for more often. It
    comes from the number of rows per ``n_lookups``, so the rows themselves are
    never sorted as a whole.
    """
    asked = valid_lookups(requests).where(F.col("route") == TRANSCRIPT_ROUTE).groupBy("id").agg(F.count(F.lit(1)).alias("n_lookups"))
    lacking = asked.join(talks.select("id"), "id", "left_semi").join(cues.select("id"), "id", "left_anti")
    records = details.where("interalId is not null").select("id", "slug", "interalId").distinct()
    tried = done.where("slug is not null").select("slug").distinct().withColumn("_tried", F.lit(True))
    found = records.join(lacking, "id").join(tried, "slug", "left").withColumn("attempted", F.coalesce("_tried", F.lit(False)))
    more = F.sum("_rows").over(Window.orderBy(F.desc("n_lookups"))) - F.col("_rows")
    places = found.groupBy("n_lookups").agg(F.count(F.lit(1)).alias("_rows")).select("n_lookups", (more + 1).alias("priority"))
    return found.join(places, "n_lookups").select("id", "slug", "interalId", "n_lookups", "attempted", "priority")
