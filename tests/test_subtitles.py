"""Subtitle times, texts and files, on cues made up for the test."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F

from talkshelf.functions.cues import clock_time
from talkshelf.plans.subtitles import subtitles
from talkshelf.sources import subtitles as subtitle_files
from talkshelf.sources.subtitles import write_subtitles

CUES = "id string, time string, text string"


def clock(ms: int) -> str:
    return f"{ms // 3600000:02d}:{ms // 60000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}"


def test_clock_times_of_any_length(spark):
    draw = random.Random(1)
    times = [0, 999, 3723004, 3599999, 359999999, 360000000] + [draw.randrange(10**n) + 10**n for n in (17, 18, 19, 37, 38, 60)]
    times += [hours * 3600000 - 1 for hours in (10**13, 10**14, 10**30, 2 * 10**31)]
    rows = spark.createDataFrame([(str(t),) for t in times], "t string").select("t", clock_time(F.col("t")), clock_time(F.col("t"), 5000))
    assert [tuple(r) for r in rows.collect()] == [(str(t), clock(t), clock(t + 5000)) for t in times]


def test_cues_last_until_the_next_greater_time(spark):
    rows = [
        ("1", "900", "b"), ("1", "900", "b"), ("1", "0900", "a"), ("1", "250000", " <i>x</i> & \r\n\u00a0\r y \n"), ("1", "3:05", "no time"),
        ("1", "5", " \t\u2003"), ("1", "7", None), ("1", None, "x"), ("2", "9" * 20, "late"), (None, "1", "no talk"),
    ]
    found = sorted(map(tuple, subtitles(spark.createDataFrame(rows, CUES)).collect()))
    assert found == [
        ("1", 1, "00:00:00.900", "00:04:10.000", "a"),
        ("1", 2, "00:00:00.900", "00:04:10.000", "b"),
        ("1", 3, "00:04:10.000", "00:04:15.000", "&lt;i&gt;x&lt;/i&gt; &amp;\ny"),
        ("2", 1, clock(int("9" * 20)), clock(int("9" * 20) + 5000), "late"),
    ]


def test_each_talk_has_one_file_with_its_cues_in_order(spark, scratch):
    rows = [(str(i % 7), str(i * 731), f"line {i}") for i in range(20000)] + [("a/b", "1", "x"), ("", "1", "y")]
    write_subtitles(subtitles(spark.createDataFrame(rows, CUES).repartition(5)), f"{scratch}/files")
    files = {f.parent.name: f.read_text() for f in Path(scratch).glob("files/*/*.txt")}
    assert len(files) == 9 == len(list(Path(scratch).glob("files/*/*.txt")))
    for talk in range(7):
        times = [i * 731 for i in range(talk, 20000, 7)]
        ends = times[1:] + [times[-1] + 5000]
        blocks = [f"{clock(a)} --> {clock(b)}\nline {a // 731}\n\n" for a, b in zip(times, ends)]
        assert files[f"file={talk}.vtt"] == "WEBVTT\n\n" + "".join(blocks)
    assert files["file=.vtt"].endswith("\ny\n\n")


def test_files_written_by_the_tasks_equal_those_of_sparks_writer(spark, scratch, monkeypatch):
    # Made-up ids with characters that folder names can't hold.
    ids = ["a/b", "", "50%", "x=1 [y]", "\u00e9", "q?:*", "#^{", "3"]
    rows = subtitles(spark.createDataFrame([(i, str(n), f"{i} {n}\n\u00df") for i in ids for n in range(3)], CUES))
    write_subtitles(rows, f"{scratch}/tasks")
    assert all(len(list(folder.iterdir())) == 1 for folder in Path(scratch).glob("tasks/file=*"))
    monkeypatch.setattr(subtitle_files, "mounted_path", lambda *_: None)
    write_subtitles(rows, f"{scratch}/spark")
    tasks, sparks = ({f.parent.name: f.read_bytes() for f in Path(scratch).glob(f"{by}/*/*.txt")} for by in ("tasks", "spark"))
    assert tasks == sparks and len(tasks) == len(ids)
