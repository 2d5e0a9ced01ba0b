"""Where jobs put the collections and files they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. Each run takes a fresh sub-folder and never removes anything it
did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    That is ``spark.checkpoint.dir``, or the folder set on the running
    context with ``setCheckpointDir``. Only a local session without either
    gets a folder of its own, registered as its checkpoint folder; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="talkshelf-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/talkshelf/{job}-{uuid.uuid4().hex}"


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder in the machines' own or mounted file systems; None for one in another store."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toUri()
    return found.getPath() if found.getScheme() == "file" else None


def stored_rows(rows: DataFrame, step: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back.

    Later steps start from files that outlive any executor, and the work
    above them runs once.
    """
    path = run_folder(rows.sparkSession, step)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet rows at ``path``, or None if there is no such folder; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
