"""Where jobs keep their tables and models, and stage bookkeeping.

Run folders lie under the shared directory named by ``spark.checkpoint.dir``. They are
named after the input's files, their sizes and times, so changed input never meets results
of the old. Each call of a job has a folder of its own; jobs that resume after a stop keep
one folder for the same input. Written tables also cut lineage: later stages read them back
instead of recomputing from the raw export.
"""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import file_system, fresh_tag, hadoop_path, input_tag, workspace

#: Largest rows per output file, so files stay a manageable size at scale.
ROWS_PER_FILE = 5_000_000


def run_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A new folder for one run of a job over ``root``."""
    return resumable_dir(spark, root, *parts, fresh_tag())


def resumable_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """The folder of a job over ``root``, the same in every application until the input changes."""
    return workspace(spark, "runs", input_tag(spark, root), *parts)


def path_tag(*paths: str) -> str:
    """Short name for paths, whatever lies there."""
    return hashlib.sha1("\n".join(path.rstrip("/") for path in paths).encode()).hexdigest()[:12]


def _files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and time of every file under ``path``."""
    found, files = {}, file_system(spark, path).listFiles(hadoop_path(spark, path), True)
    while files.hasNext():
        file = files.next()
        found[file.getPath().toString()] = [file.getLen(), file.getModificationTime()]
    return found


def stream_dir(spark: SparkSession, sources: list[str], job: str, history: list[str] = ()) -> str:
    """The folder of a stream over ``sources``, the same in every application.

    New files under the sources keep it, so the stream goes on with them alone. Only where a
    file that it has read was changed, or where ``history`` changed at all, it starts afresh.
    """
    place = workspace(spark, "streams", path_tag(*sources), job, *(input_tag(spark, path) for path in history))
    now = {name: state for path in sources for name, state in _files(spark, path).items()}
    folder, known = json.loads(read_marker(spark, f"{place}/read") or '["", {}]')
    if not folder or any(now.get(name, state) != state for name, state in known.items()):
        folder, known = f"{place}/{fresh_tag()}", {}
    if now.keys() - known.keys():
        write_marker(spark, f"{place}/read", json.dumps([folder, known | now]))
    return folder


def remember(spark: SparkSession, root: str, job: str, out: str) -> None:
    """Note ``out`` as the latest finished run of ``job`` over this input."""
    write_marker(spark, resumable_dir(spark, root, "latest", job), out)


def recall(spark: SparkSession, root: str, job: str, run) -> str:
    """Folder of the latest finished run of ``job``; ``run(spark, root)`` first if there is none."""
    place = resumable_dir(spark, root, "latest", job)
    if read_marker(spark, place) is None:
        run(spark, root)
    return read_marker(spark, place)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the job's file system."""
    return file_system(spark, path).exists(hadoop_path(spark, path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Note one line of text at ``path``. Earlier notes stay, so a crash leaves the last whole one."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(
        f"{path}/{time.time_ns():020d}-{fresh_tag()}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The newest note at ``path`` that was written to its end."""
    if not exists(spark, path):
        return None
    notes = sorted(f.getPath().toString() for f in file_system(spark, path).listStatus(hadoop_path(spark, path)))
    for note in reversed(notes):
        if exists(spark, f"{note}/_SUCCESS"):
            return spark.read.text(note).first()[0]
    return None
