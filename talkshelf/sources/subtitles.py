"""WebVTT subtitle files."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.sources.storage import mounted_path

#: What Spark writes as ``%`` and two hex digits in the name of a partition folder.
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_subtitles(rows: DataFrame, path: str) -> None:
    """Write one WebVTT file per talk from ``(id, position, start_time, end_time, text)``.

    The file of a talk is the only one in the folder ``file=<id>.vtt`` under
    ``path``. One task sorts and writes a talk's cues row by row, so no whole
    transcript is held in memory.

    Where ``path`` is in a file system that all tasks have mounted, they write
    the files themselves. Spark's own writer starts several processes there to
    set the permissions of each new file, which takes far longer than its
    content. Any other store gets the same files from Spark's writer.

    A task writes a file under a name of the attempt, which Spark's readers pass
    over, and then moves it into place. So a repeated task replaces its own
    files with equal ones.
    """
    # Never null, as Spark would sort the rows by file once more and lose their order.
    file = F.coalesce(F.concat("id", F.lit(".vtt")), F.lit("vtt"))
    header = F.when(F.col("position") == 1, F.lit("WEBVTT\n\n")).otherwise("")
    block = F.concat(header, "start_time", F.lit(" --> "), "end_time", F.lit("\n"), "text", F.lit("\n"))
    blocks = rows.select(file.alias("file"), "position", block.alias("value")).repartition("file")
    blocks = blocks.sortWithinPartitions("file", "position").select("file", "value")
    folder = mounted_path(rows.sparkSession, path)
    if folder is None:
        blocks.write.partitionBy("file").text(path)
        return
    os.makedirs(folder)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_files = 0
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for file, texts in groupby(lines, key=lambda line: line[0]):
            place = f"{folder}/file={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', file)}"
            attempt = f"{place}/_{uuid.uuid4().hex}"
            os.makedirs(place, exist_ok=True)
            with open(attempt, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{text}\n" for _, text in texts)
            os.replace(attempt, f"{place}/part-0.txt")
            n_files += 1
        yield pa.RecordBatch.from_pydict({"n_files": [n_files]})

    blocks.mapInArrow(write_files, "n_files long").write.format("noop").mode("overwrite").save()
    open(f"{folder}/_SUCCESS", "w").close()
