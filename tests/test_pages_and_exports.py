"""Pages built from flat rows, and a catalog built from CSV exports."""

from __future__ import annotations

from pyspark.sql import functions as F
from talkshelf.jobs import collections
from talkshelf.sources.csv import write_csv
from talkshelf.sources.tables import read_table
from tests.conftest import bag, data_dir


def test_a_catalog_from_csv_exports_equals_the_one_from_parquet(spark, scratch):
    tables = data_dir("sf0.001")
    for name in ("talks", "details", "images"):
        write_csv(read_table(spark, tables, name), f"{scratch}/{name}.csv")
    plain = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    read_table(spark, tables, "tags").write.options(**plain).csv(f"{scratch}/tags.csv")
    found, want = collections.build_catalog(spark, scratch, format="csv"), collections.build_catalog(spark, tables)
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in want.columns if c != "tags"]
    assert found.count() > 0 and bag(found.collect()) == bag(want.select(*texts, "tags").collect())


def test_watch_next_and_transcripts_from_csv_exports_equal_those_from_parquet(spark, scratch):
    plain = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    for name in ("talks", "details", "images", "tags", "related_videos", "transcripts"):
        table = read_table(spark, data_dir("sf0.001"), name)
        table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in table.columns]).write.parquet(f"{scratch}/{name}.parquet")
        if name in ("tags", "related_videos"):
            table.write.options(**plain).csv(f"{scratch}/{name}.csv")
        else:
            write_csv(table, f"{scratch}/{name}.csv")
    for build in (collections.build_watch_next, collections.build_transcripts):
        found, want = build(spark, scratch, format="csv"), build(spark, scratch)
        assert found.count() > 0 and bag(found.collect()) == bag(want.collect())
