"""A resumable harvest: cue files and attempted slugs, stored run by run.

Layout under the store's root::

    work/v=<n>/attempt=<a>/   work list of run n: the chosen record per pending slug
    cues/v=<n>/attempt=<a>/   cues harvested by that attempt (header CSV)
    slugs/v=<n>/attempt=<a>/  slugs that the attempt added to the attempted ones
    commits/                  one small record per finished run, naming its attempt

Every attempt at run ``n`` writes into new ``attempt`` folders, so nothing is
ever overwritten or removed. The commit record is written last, as one file
that appears as a whole or not at all. Whatever an attempt without a record
left behind is ignored; the rerun plans the same work list in new folders, so
no slug is repeated and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from talkshelf.plans.harvest import Harvest, harvest_work, work_list
from talkshelf.schemas import CUES_SCHEMA, HARVESTED_SLUGS_SCHEMA
from talkshelf.sources.csv import read_csv_multiline, write_csv
from talkshelf.sources.storage import read_if_stored

COMMIT_SCHEMA = "v long, attempt string, has_cues boolean"

#: Read as null instead of the empty field, so that an empty text in quotes stays one.
NO_TEXT = "\x01"


class HarvestStore:
    """Attempted slugs and cue files of all finished runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[Row]:
        """The record of every finished run, oldest first: three values each."""
        commits = read_if_stored(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)
        return [] if commits is None else commits.orderBy("v").collect()

    def _commit(self, version: int, attempt: str, has_cues: bool) -> None:
        record = self.spark.createDataFrame([(version, attempt, has_cues)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def version(self) -> int:
        """Latest committed version, or -1 before the first."""
        commits = self._commits()
        return commits[-1].v if commits else -1

    def slugs(self, version: int | None = None) -> DataFrame:
        """The slugs attempted up to a version (the latest by default), once each."""
        paths = [f"{self.root}/slugs/v={r.v}/attempt={r.attempt}" for r in self._commits() if version is None or r.v <= version]
        if not paths:
            return self.spark.createDataFrame([], HARVESTED_SLUGS_SCHEMA)
        return self.spark.read.schema(HARVESTED_SLUGS_SCHEMA).parquet(*paths).distinct()

    def start(self, harvested: DataFrame) -> None:
        """Store an existing attempted-slug list, which may be empty, as the first version."""
        if self._commits():
            raise ValueError(f"{self.root} already holds a harvest")
        attempt = uuid.uuid4().hex
        harvested.select("slug").write.parquet(f"{self.root}/slugs/v=0/attempt={attempt}")
        self._commit(0, attempt, False)

    def cues(self, version: int | None = None) -> DataFrame:
        """The cues written by one committed run, or by all, read back unchanged from their CSV files."""
        commits = [r for r in self._commits() if r.has_cues and version in (None, r.v)]
        if not commits:
            return self.spark.createDataFrame([], CUES_SCHEMA)
        paths = [f"{self.root}/cues/v={r.v}/attempt={r.attempt}" for r in commits]
        return read_csv_multiline(self.spark, paths, nullValue=NO_TEXT).select(*CUES_SCHEMA.fieldNames())

    def run(self, details: DataFrame, responses: DataFrame) -> Harvest:
        """Harvest every pending slug, write its cues and slugs, then commit the run."""
        version = self.version() + 1
        part = f"v={version}/attempt={(attempt := uuid.uuid4().hex)}"
        work_list(details, self.slugs()).write.parquet(f"{self.root}/work/{part}")
        planned = harvest_work(self.spark.read.parquet(f"{self.root}/work/{part}"), responses)
        write_csv(planned.cues, f"{self.root}/cues/{part}")
        planned.attempted.select(F.col("slug")).distinct().write.parquet(f"{self.root}/slugs/{part}")
        self._commit(version, attempt, True)
        return planned
