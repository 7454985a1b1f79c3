"""Spark session settings and the shared working folder.

Jobs that write tables or models put them under the folder the cluster names
in ``spark.checkpoint.dir``; that folder must be on shared storage so that a
lost executor's work can be re-read by any other executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library relies on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shelfcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the library's defaults (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings that results depend on (time zone above all)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every application.

    Where the setting is missing, a local session gets a fresh folder of its own; on a
    cluster that is an error, because executors could not see each other's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                               "before running jobs that write tables or models")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared directory, named by the given parts."""
    return "/".join([shared_dir(spark), "shelfcast", *parts])


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``."""
    return hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_tag(spark: SparkSession, path: str) -> str:
    """Short name for the files under ``path`` as they are now: names, sizes and times."""
    found, files = [path.rstrip("/")], file_system(spark, path).listFiles(hadoop_path(spark, path), True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def fresh_tag() -> str:
    """Unique name for a one-off output folder."""
    return uuid.uuid4().hex[:12]
