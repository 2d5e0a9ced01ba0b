"""The command line runs a job and stores its result."""

from __future__ import annotations

from talkshelf.__main__ import main
from tests.conftest import data_dir


def test_builds_a_collection_with_default_settings(spark, scratch):
    main(["build_watch_next", data_dir("sf0.001"), scratch + "/watch-next"])
    assert "related_videos" in spark.read.parquet(scratch + "/watch-next").columns


def test_runs_a_job_into_a_folder(spark, scratch):
    main(["key_audit", data_dir("sf0.001"), scratch + "/audit", "--format", "json"])
    rows = spark.read.json(scratch + "/audit").collect()
    assert sorted(r.table_name for r in rows) == sorted(
        ["talks", "details", "images", "tags", "related_videos", "transcripts"]
    )
