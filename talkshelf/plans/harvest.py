"""The transcript harvest: stored API responses -> the flat cue table.

The harvester works per slug. For every slug not yet attempted it takes one
details record (several talk ids can share a slug), uses that record's
internal id, reads the latest stored response for it and turns a usable
response into cue rows. Every slug it takes counts as attempted, even
without cues, so the next run skips it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.functions.payloads import transcript_payload
from talkshelf.functions.responses import cues, is_usable, parse_response
from talkshelf.operators.dedup import first_per_slug, latest_per_key
from talkshelf.operators.joins import pending


def latest_responses(responses: DataFrame) -> DataFrame:
    """One response per internal id: latest ``fetched_at``, then greatest body text."""
    return latest_per_key(responses, "interalId", "fetched_at", "body")


def responses_with_transcript(responses: DataFrame) -> DataFrame:
    """Responses whose body carries a transcript (at least one paragraph)."""
    return responses.where(is_usable(parse_response(F.col("body"))))


def stale_responses(responses: DataFrame, now: int, max_age: int) -> DataFrame:
    """``(interalId, fetched_at, reason)`` of videos whose latest response should be fetched again.

    It is ``unusable`` if it carries no transcript, whatever its age, and
    ``old`` if it was fetched more than ``max_age`` seconds before ``now``, in
    seconds since 1970 UTC.
    """
    unusable = ~is_usable(parse_response(F.col("body")))
    old = F.col("fetched_at") < F.timestamp_seconds(F.lit(now - max_age))
    reason = F.when(unusable, "unusable").when(old, "old")
    return latest_responses(responses).select("interalId", "fetched_at", reason.alias("reason")).where("reason is not null")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """``(interalId, fetched_at, time, text)``: one row per cue of every usable response."""
    parsed = responses.select("interalId", "fetched_at", parse_response(F.col("body")).alias("_p"))
    return parsed.select("interalId", "fetched_at", F.inline(cues(F.col("_p"))))


def pending_slugs(details: DataFrame, done: DataFrame) -> DataFrame:
    """``(slug, n_records)`` of detail slugs not yet attempted (null is one slug)."""
    counts = details.groupBy("slug").agg(F.count(F.lit(1)).alias("n_records"))
    return pending(counts, done.select("slug"))


def work_list(details: DataFrame, done: DataFrame) -> DataFrame:
    """``(slug, id, interalId, n_records)``: the record chosen for each pending slug."""
    return pending(first_per_slug(details), done.select("slug"))


@dataclass
class Harvest:
    """The lazy results of one harvest over a work list."""

    work: DataFrame
    fetched: DataFrame

    @property
    def cues(self) -> DataFrame:
        """``(id, internalId, time, text)``: one row per cue, repeats kept."""
        return self.fetched.select(
            "id", F.col("interalId").alias("internalId"), F.inline(cues(F.col("_parsed")))
        )

    @property
    def attempted(self) -> DataFrame:
        """``(slug)`` of every work-list entry, with or without cues."""
        return self.work.select("slug")

    @property
    def misses(self) -> DataFrame:
        """``(slug, id, interalId, reason)`` for entries that give no cue.

        ``no_id``: the record has no internal id; ``no_response``: nothing is
        stored for it; ``no_cues``: its latest response is unusable or all its
        paragraphs are empty.
        """
        n_cues = F.coalesce(F.array_size(cues(F.col("_parsed"))), F.lit(0))
        reason = (
            F.when(F.col("interalId").isNull(), F.lit("no_id"))
            .when(F.col("_has_response").isNull(), F.lit("no_response"))
            .when(n_cues == 0, F.lit("no_cues"))
        )
        return self.fetched.select("slug", "id", "interalId", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )


def harvest(details: DataFrame, responses: DataFrame, done: DataFrame) -> Harvest:
    """Plan a harvest of every slug of ``details`` that ``done`` does not hold."""
    return harvest_work(work_list(details, done), responses)


def harvest_work(work: DataFrame, responses: DataFrame) -> Harvest:
    """Plan a harvest of a work list ``(slug, id, interalId, n_records)``.

    Responses of other ids are left out before any is grouped or parsed.
    """
    wanted = responses.join(work.select("interalId"), "interalId", "left_semi").select(*responses.columns)
    latest = latest_responses(wanted).select(
        "interalId", F.lit(True).alias("_has_response"), parse_response(F.col("body")).alias("_parsed")
    )
    fetched = work.join(latest, "interalId", "left").select(
        "slug", "id", "interalId", "n_records", "_has_response", "_parsed"
    )
    return Harvest(work=work, fetched=fetched)


def harvest_transcripts(details: DataFrame, responses: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """``(id, internalId, time, text)`` harvested for every slug not in ``done``.

    Without ``done`` every slug is pending.
    """
    if done is None:
        done = details.sparkSession.createDataFrame([], "slug string")
    return harvest(details, responses, done).cues


def transcript_requests(details: DataFrame, done: DataFrame, language: str = "en") -> DataFrame:
    """``(id, slug, interalId, payload)``: the fetch work list of the pending slugs."""
    return fetch_requests(work_list(details, done), language)


def fetch_requests(work: DataFrame, language: str = "en") -> DataFrame:
    """``(id, slug, interalId, payload)``: the API request to post per work-list entry."""
    return work.where(F.col("interalId").isNotNull()).select(
        "id", "slug", "interalId", transcript_payload(F.col("interalId"), language).alias("payload")
    )
