"""Typed access to the catalog tables of one folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from talkshelf.operators.audits import key_counts
from talkshelf.schemas import (
    CUE_COLUMNS,
    DETAIL_COLUMNS,
    EDGE_COLUMNS,
    IMAGE_COLUMNS,
    TAG_COLUMNS,
    TALK_COLUMNS,
)
from talkshelf.sources.csv import read_csv_plain, read_csv_quoted
from talkshelf.sources.csv_exports import read_csv_export
from talkshelf.sources.tables import read_table

log = logging.getLogger("talkshelf")

#: How quotes are escaped in the CSV export of each catalog table; any text may hold line breaks.
CSV_READERS = {
    "talks": read_csv_quoted,
    "details": read_csv_quoted,
    "images": read_csv_quoted,
    "tags": read_csv_plain,
    "related_videos": read_csv_plain,
    "transcripts": read_csv_quoted,
}


class Tables:
    """The catalog tables of ``tables_dir``, each read by column name.

    The talk list keeps every column it has (extra columns pass through to
    the documents); the other tables are read with their known columns only.
    With ``format`` ``csv`` the six catalog tables are CSV exports named
    ``<table>.csv``, each read in its own dialect with its known columns;
    empty texts are then null.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, format: str = "parquet"):
        if format not in ("parquet", "csv"):
            raise ValueError("tables are stored as parquet or csv")
        self.spark = spark
        self.dir = tables_dir
        self.format = format

    def _read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        if self.format == "csv" and name in CSV_READERS:
            return read_csv_export(self.spark, f"{self.dir.rstrip('/')}/{name}.csv", CSV_READERS[name], columns or TALK_COLUMNS)
        return read_table(self.spark, self.dir, name, columns)

    def talks(self) -> DataFrame:
        df = self._read("talks")
        return df.select("id", *[c for c in df.columns if c != "id"])

    def details(self) -> DataFrame:
        return self._read("details", DETAIL_COLUMNS)

    def images(self) -> DataFrame:
        return self._read("images", IMAGE_COLUMNS)

    def tags(self) -> DataFrame:
        return self._read("tags", TAG_COLUMNS)

    def edges(self) -> DataFrame:
        return self._read("related_videos", EDGE_COLUMNS)

    def cues(self) -> DataFrame:
        return self._read("transcripts", CUE_COLUMNS)

    def responses(self) -> DataFrame:
        return self._read("responses", ["interalId", "fetched_at", "body"])

    def harvested_slugs(self) -> DataFrame:
        return self._read("harvested_slugs", ["slug"])

    def requests(self) -> DataFrame:
        return self._read("requests", ["request_id", "received_at", "route", "body"])


def report_talk_keys(talks: DataFrame) -> tuple[int, int]:
    """Log the talk list's row count and its count of non-null ids (one scan)."""
    row = key_counts(talks, "id").first()
    n_rows, n_with_key = int(row["n_rows"]), int(row["n_with_key"])
    log.info("talks: %d rows, %d with an id", n_rows, n_with_key)
    return n_rows, n_with_key
