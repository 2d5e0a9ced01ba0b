"""A small hand-written catalog covering both key spaces, dangling edges,
self-loops, repeated tags, null keys and cue times that sort wrongly as text."""

from __future__ import annotations

TALKS = [("1", "Alpha", "u1"), ("2", "Beta", "u2"), ("3", "Gamma", "u3"), (None, "No key", "u4")]
DETAILS = [
    ("1", "alpha", "101", "d1", "600", "s1", "Ann", "2024-01-01"),
    ("2", "beta", "102", "d2", "700", "s2", "Bo", "2024-02-01"),
    ("9", "alpha", "109", "d9", "900", "s9", "Cy", "2024-09-01"),
]
IMAGES = [("1", "i1b"), ("1", "i1a"), ("2", "i2")]
TAGS = [("1", "tech"), ("1", "art"), ("1", "art"), ("2", None), ("9", "orphan")]
EDGES = [
    ("1", "101", "102", "Beta (edge)", "Bo", "701"),
    ("1", "101", "109", "Gone", None, "5"),
    ("2", "102", "102", "Self", "Bo", "700"),
    ("3", "103", "101", "Unreachable", "Ann", "600"),
]
CUES = [
    ("1", "101", "10000", "two\nlines"),
    ("1", "101", "900", 'say "hi", ok'),
    ("1", "101", "6000000", " late "),
    ("2", "102", None, None),
]


def frames(spark):
    s = spark.createDataFrame
    return dict(
        talks=s(TALKS, "id string, title string, url string"),
        details=s(
            DETAILS,
            "id string, slug string, interalId string, description string, duration string, "
            "socialDescription string, presenterDisplayName string, publishedAt string",
        ),
        images=s(IMAGES, "id string, url string"),
        tags=s(TAGS, "id string, tag string"),
        edges=s(
            EDGES,
            "id string, internalId string, related_id string, title string, "
            "presenterDisplayName string, duration string",
        ),
        cues=s(CUES, "id string, internalId string, time string, text string"),
    )
