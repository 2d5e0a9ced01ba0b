"""The resumable harvest: no slug repeated or lost across stops and reruns."""

from __future__ import annotations

import pytest

from talkshelf.plans.harvest import harvest
from talkshelf.plans.harvest_store import HarvestStore
from tests.conftest import bag

# Made-up detail records and stored API responses, for the test only.
DETAILS = [
    ("1", "alpha", "101"),
    ("9", "alpha", "109"),
    ("2", "beta", "102"),
    ("3", "gamma", None),
    ("4", None, "104"),
    ("5", "delta", "105"),
    ("6", "eps", "106"),
]
RESPONSES = [
    ("101", "2024-05-07 10:00:00", '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":900,"text":"a"},{"time":10000,"text":" b "}]}]}}}]'),
    ("101", "2024-05-01 10:00:00", '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":1,"text":"old"}]}]}}}]'),
    ("102", "2024-05-07 10:00:00", "[]"),
    ("104", "2024-05-07 10:00:00", '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":null,"text":"x\\ny"}]}]}}}]'),
    ("105", "2024-05-07 10:00:00", '[{"data":{"translation":{"paragraphs":[{"cues":[{"time":5,"text":"d"}]}]}}}]'),
]


@pytest.fixture
def inputs(spark):
    details = spark.createDataFrame(DETAILS, "id string, slug string, interalId string")
    for c in ("description", "duration", "socialDescription", "presenterDisplayName", "publishedAt"):
        details = details.withColumn(c, details["id"].cast("string").substr(0, 0))
    responses = spark.createDataFrame(RESPONSES, "interalId string, fetched_at string, body string").selectExpr(
        "interalId", "CAST(fetched_at AS TIMESTAMP) AS fetched_at", "body"
    )
    done = spark.createDataFrame([("eps",)], "slug string")
    return details, responses, done


def test_run_writes_cues_and_commits_attempted_slugs(spark, inputs, scratch):
    details, responses, done = inputs
    store = HarvestStore(spark, scratch)
    store.start(done)
    cues = store.run(details, responses).cues
    assert bag(cues.collect()) == bag(
        [("1", "101", "900", "a"), ("1", "101", "10000", " b "), ("4", "104", None, "x\ny"), ("5", "105", "5", "d")]
    )
    assert store.version() == 1
    assert sorted(r.slug or "" for r in store.slugs().collect()) == ["", "alpha", "beta", "delta", "eps", "gamma"]
    assert bag(store.cues().collect()) == bag(cues.collect())
    assert store.run(details, responses).cues.count() == 0
    assert store.version() == 2


def test_rerun_after_a_stop_repeats_and_loses_nothing(spark, inputs, scratch):
    details, responses, done = inputs
    store = HarvestStore(spark, scratch)
    store.start(done)
    # A stop after the cue files were written but before the slug list was committed.
    planned = harvest(details, responses, store.slugs())
    from talkshelf.sources.csv import write_csv

    write_csv(planned.cues, scratch + "/cues/v=1/attempt=stopped")
    assert store.version() == 0
    store.run(details, responses)
    assert store.version() == 1
    assert bag(store.cues().collect()) == bag(planned.cues.collect())


def test_two_resumed_halves_equal_one_run(spark, inputs, scratch):
    details, responses, done = inputs
    whole = HarvestStore(spark, scratch + "/whole")
    whole.start(done)
    whole.run(details, responses)
    halves = HarvestStore(spark, scratch + "/halves")
    halves.start(done)
    halves.run(details.where("slug IN ('alpha', 'gamma')"), responses)
    halves.run(details, responses)
    assert bag(halves.cues().collect()) == bag(whole.cues().collect())
    assert bag(halves.slugs().collect()) == bag(whole.slugs().collect())


def test_first_harvest_of_all(spark, inputs, scratch):
    details, responses, done = inputs
    started, plain = HarvestStore(spark, scratch + "/started"), HarvestStore(spark, scratch + "/plain")
    started.start(done.limit(0))
    assert started.version() == 0 and plain.version() == -1
    for store in (started, plain):
        cues = store.run(details, responses).cues
        assert cues.count() == 4 and bag(store.cues().collect()) == bag(cues.collect())
        assert store.slugs().count() == 6


def test_a_stop_while_committing_does_not_block_the_store(spark, inputs, scratch):
    details, responses, done = inputs
    store = HarvestStore(spark, scratch)
    store.start(done)
    # Made up for the test: slugs that a stopped attempt left without a commit record.
    done.selectExpr("'alpha' AS slug").write.parquet(scratch + "/slugs/v=1/attempt=stopped")
    cues = store.run(details, responses).cues
    assert store.version() == 1 and bag(store.cues().collect()) == bag(cues.collect()) and cues.count() == 4
