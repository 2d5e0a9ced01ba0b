"""talkshelf: Spark jobs for a catalog of recorded talks.

The library turns flat talk tables (talks, details, images, tags, watch-next
edges, transcript cues, stored transcript API responses and lookup requests)
into nested per-talk documents, answers paged lookups for whole tables of
requests at once, and shapes the results the way the mobile clients show them.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune, push down and plan
the work; only readers and writers touch storage.
"""

__version__ = "0.1.0"
