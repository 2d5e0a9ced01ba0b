"""Shared fixtures: one local Spark session, table folders and a DuckDB runner.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and the ``odd`` folder of deliberately dirty rows) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = [
    "talks",
    "details",
    "images",
    "tags",
    "related_videos",
    "transcripts",
    "responses",
    "harvested_slugs",
    "requests",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("talkshelf-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="talkshelf-tests-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)


def normalize(value):
    """Spark rows and DuckDB tuples as comparable plain values."""
    if isinstance(value, Row):
        return tuple((k, normalize(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples: an order-insensitive multiset."""
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list]:
    """Run ``sql`` in DuckDB over views named after the tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()
