"""Incoming records: streaming clean, keyed current state, batch counts.

Records arrive as Parquet files of ``inventory_incoming``. Every streaming job
reads them with a declared schema, keeps its progress in a checkpoint beside
its output (so a restart resumes without losing or repeating rows) and runs
with ``availableNow``: it processes what has arrived, in as many micro-batches
as the source gives, and stops. Results do not depend on how arrivals are cut
into micro-batches.

Re-sent records share ``record_id`` and are identical, arrival time included. Each
micro-batch is therefore compared with the stored records of its own arrival days, however
late it comes, and no first-time record is ever dropped. A micro-batch that is repeated
after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.cleaning import clean_inventory
from shelfcast.plans.period_table import PeriodTable
from shelfcast.plans.workspace import exists, stream_dir

#: Seconds after the end of a record's day beyond which it counts as late.
LATE_AFTER_S = 48 * 3600
DAY_S = 86400
KEY = ["store_id", "product_id", "date_timestamp"]
CLEAN_INCOMING_COLUMNS = ["record_id", "batch_id", "received_at"] + [
    c for c in schemas.CLEAN_COLUMNS if c != schemas.LABEL]


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files under ``path``.

    A folder is watched for new files; a single file is read by watching its
    folder for that file name only. Files count however old they are.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def incoming_path(root: str) -> str:
    return f"{root.rstrip('/')}/inventory_incoming.parquet"


def incoming_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder of the incoming jobs, with their checkpoints."""
    return "/".join([stream_dir(spark, [incoming_path(root)], "incoming"), *parts])


def append_new(table: str):
    """foreachBatch function that cleans a micro-batch and adds its new records to ``table``.

    The table is kept by batch and arrival day, so only the batch's own days are read.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("received_at").cast("string"), F.lit("none"))
        new = (clean_inventory(batch.dropDuplicates(["record_id"])).select(*CLEAN_INCOMING_COLUMNS)
               .withColumn("arrival_day", day)).persist()
        if batch_id and exists(spark, table):
            days = [row[0] for row in new.select("arrival_day").distinct().collect()]
            known = (spark.read.schema(stored_incoming_schema()).parquet(table)
                     .where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days)))
            fresh = new.join(known.select("record_id"), "record_id", "left_anti")
        else:
            fresh = new
        (fresh.select(*CLEAN_INCOMING_COLUMNS, "arrival_day").hint("rebalance", "arrival_day").write.mode("overwrite")
         .partitionBy("arrival_day").parquet(f"{table}/batch={batch_id}"))
        new.unpersist()
    return append


#: What streams remember is kept on disk, so a task needs no more memory however much that is.
#: Joins keep both sides in one store instead of four.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def run_stream(query_writer, checkpoint: str) -> None:
    """Process what has arrived since the checkpoint, then stop.

    A checkpoint that was begun with other state settings goes on with those.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        conf.set(key, value)
    try:  # a query keeps the settings that it was started with
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def run_clean_stream(spark: SparkSession, source: str, out: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Append cleaned, de-duplicated incoming records to ``out/table``."""
    stream = file_stream(spark, source, schemas.INCOMING_SCHEMA, files_per_trigger)
    run_stream(stream.writeStream.foreachBatch(append_new(f"{out}/table")), f"{out}/checkpoint")
    if not exists(spark, f"{out}/table"):
        spark.createDataFrame([], clean_incoming_schema()).write.parquet(f"{out}/table")
    return (spark.read.schema(stored_incoming_schema()).parquet(f"{out}/table")
            .select(*CLEAN_INCOMING_COLUMNS))


def stored_incoming_schema():
    """The clean columns and those that the table is kept by."""
    return clean_incoming_schema().add("batch", "long").add("arrival_day", "string")


def clean_incoming_schema():
    from pyspark.sql import types as T
    by_name = {f.name: f for f in schemas.INCOMING_SCHEMA.fields}
    by_name.update({f.name: f for f in schemas.CLEAN_SCHEMA.fields})
    return T.StructType([by_name[c] for c in CLEAN_INCOMING_COLUMNS])


def incoming_stream_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean incoming table after streaming every arrived record."""
    out = incoming_dir(spark, root, "clean")
    return run_clean_stream(spark, incoming_path(root), out)


# ---------------------------------------------------------------- current state


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (store, product, day): latest arrival, then larger record_id."""
    cols = [c for c in df.columns]
    keyed = df.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                     & F.col("date_timestamp").isNotNull())
    best = keyed.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "record_id")).alias("_r"))
    return best.select("_r.*")


def state_table(spark: SparkSession, state: str) -> PeriodTable:
    """The current state, kept per day: late and corrected records rewrite only their own days."""
    return PeriodTable(spark, state, clean_incoming_schema(), F.col("date_timestamp"), ["store_id", "product_id"])


def upsert_current(spark: SparkSession, state: str):
    """foreachBatch function merging a micro-batch into the current-state table.

    Merging by "latest wins" makes replays and reordering leave the table unchanged.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        state_table(spark, state).merge(latest_per_key(batch.select(*CLEAN_INCOMING_COLUMNS)), f"v{batch_id:012d}",
                                        lambda old, new: latest_per_key(old.unionByName(new)))
    return merge


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """The current-state table: every day's current folder, read together."""
    return state_table(spark, state).read()


def clean_table_path(spark: SparkSession, root: str) -> str:
    """Where the clean incoming records are kept, after all that arrived were added."""
    base = incoming_dir(spark, root)
    run_clean_stream(spark, incoming_path(root), f"{base}/clean")
    return f"{base}/clean/table"


def clean_records_stream(spark: SparkSession, table: str) -> DataFrame:
    """The clean incoming records as a stream."""
    return file_stream(spark, table, clean_incoming_schema())


def incoming_upsert_current(spark: SparkSession, root: str) -> DataFrame:
    """The keyed current-state table after merging every cleaned record."""
    base = incoming_dir(spark, root)
    run_clean_stream(spark, incoming_path(root), f"{base}/clean")
    state = f"{base}/current_state"
    stream = spark.readStream.schema(clean_incoming_schema()).parquet(f"{base}/clean/table")
    run_stream(stream.writeStream.foreachBatch(upsert_current(spark, state)),
         f"{state}/checkpoint")
    return current_state(spark, state)


# ----------------------------------------------------------------- batch counts


def is_late(received_at="received_at", day="date_timestamp"):
    """True when the record arrived more than 48 hours after its day ended."""
    end = (F.col(day) + F.lit(DAY_S + LATE_AFTER_S)) * F.lit(1_000_000)
    return F.col(day).isNotNull() & (F.unix_micros(F.col(received_at)) > end)


def batch_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_late()).alias("late_records"),
        F.count_if(F.col("date_timestamp").isNull()).alias("undated"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def incoming_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch, counts kept by a checkpointed streaming aggregate."""
    base = incoming_dir(spark, root)
    run_clean_stream(spark, incoming_path(root), f"{base}/clean")
    out = f"{base}/batch_counts"
    stream = spark.readStream.schema(clean_incoming_schema()).parquet(f"{base}/clean/table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table")

    run_stream(batch_counts(stream).writeStream.outputMode("complete").foreachBatch(publish),
         f"{out}/checkpoint")
    if not exists(spark, f"{out}/table"):
        return batch_counts(spark.read.schema(clean_incoming_schema()).parquet(f"{base}/clean/table"))
    return spark.read.parquet(f"{out}/table")


def late_records(clean: DataFrame) -> DataFrame:
    lateness = (F.unix_micros(F.col("received_at"))
                - (F.col("date_timestamp") + F.lit(DAY_S)) * F.lit(1_000_000)) / F.lit(3.6e9)
    return clean.where(is_late()).select(
        "record_id", "store_id", "product_id", "date_timestamp", "received_at",
        lateness.alias("lateness_hours"))


def incoming_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived more than 48 hours after their day ended."""
    base = incoming_dir(spark, root)
    return late_records(run_clean_stream(spark, incoming_path(root), f"{base}/clean"))
