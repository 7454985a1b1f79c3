import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.streaming import incoming as I


@pytest.fixture(scope="module")
def feed(small_root, tmp_path_factory):
    """The incoming table cut into four arrival files, in arrival order."""
    table = pq.read_table(os.path.join(small_root, "inventory_incoming.parquet"))
    folder = tmp_path_factory.mktemp("feed")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(folder), table.num_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batching_does_not_matter(spark, feed, tmp_path):
    folder, _ = feed
    one = I.run_clean_stream(spark, folder, str(tmp_path / "one"))
    many = I.run_clean_stream(spark, folder, str(tmp_path / "many"), files_per_trigger=1)
    assert _rows(one) == _rows(many)
    ids = [r.record_id for r in one.select("record_id").collect()]
    assert len(ids) == len(set(ids))


def test_older_records_after_newer_ones_are_kept(spark, feed, tmp_path):
    """Deliveries in reverse order, each in a run of its own, with one delivered twice."""
    folder, _ = feed
    late, out = tmp_path / "late", str(tmp_path / "out")
    late.mkdir()
    for name, part in (("a", 3), ("b", 0), ("c", 0), ("d", 2), ("e", 1)):
        pq.write_table(pq.read_table(f"{folder}/part-{part}.parquet"), late / f"{name}.parquet")
        table = I.run_clean_stream(spark, str(late), out)
    want = spark.read.parquet(folder).select("record_id").distinct()
    assert table.count() == want.count() == table.join(want, "record_id").count()


def test_restart_neither_loses_nor_repeats(spark, feed, tmp_path):
    folder, _ = feed
    first = _rows(I.run_clean_stream(spark, folder, str(tmp_path / "s")))
    again = _rows(I.run_clean_stream(spark, folder, str(tmp_path / "s")))
    assert first == again


def test_upsert_latest_wins_and_replay_is_idempotent(spark, tmp_path):
    # made-up incoming records for the test
    schema = I.clean_incoming_schema()
    t0 = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)

    def row(rid, store, units, hours):
        values = {f.name: None for f in schema.fields}
        values.update(record_id=rid, batch_id=1, received_at=t0 + dt.timedelta(hours=hours),
                      store_id=store, product_id=7, date_timestamp=1735689600,
                      units_sold=float(units))
        return tuple(values[f.name] for f in schema.fields)

    batch = spark.createDataFrame([row(1, 42, 5, 0), row(2, 42, 9, 3), row(3, None, 1, 1)], schema)
    state = str(tmp_path / "state")
    merge = I.upsert_current(spark, state)
    merge(batch, 0)
    merge(batch, 0)
    merge(batch, 1)
    got = I.current_state(spark, state).collect()
    assert len(got) == 1 and got[0].record_id == 2 and got[0].units_sold == 9.0
    # a later batch touching another day leaves the first day as it was
    other = spark.createDataFrame([row(4, 42, 1, 5)], schema).withColumn(
        "date_timestamp", F.lit(1735776000).cast("long"))
    merge(other, 2)
    got = sorted(I.current_state(spark, state).collect(), key=lambda r: r.date_timestamp)
    assert [r.record_id for r in got] == [2, 4]


def test_late_records(spark):
    # made-up arrival times for the test
    schema = I.clean_incoming_schema()
    day = 1735689600  # 2025-01-01
    end = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)

    def row(rid, hours, date=day):
        values = {f.name: None for f in schema.fields}
        values.update(record_id=rid, batch_id=1, received_at=end + dt.timedelta(hours=hours),
                      date_timestamp=date)
        return tuple(values[f.name] for f in schema.fields)

    df = spark.createDataFrame([row(1, 47.5), row(2, 48.0), row(3, 60.25), row(4, 100, None)], schema)
    late = {r.record_id: r.lateness_hours for r in I.late_records(df).collect()}
    assert late == {3: pytest.approx(60.25)}
    counts = I.batch_counts(df).first()
    assert (counts.records, counts.late_records, counts.undated) == (4, 1, 1)


def test_clean_stream_matches_batch_cleaning(spark, small_root, tmp_path):
    from shelfcast.operators.cleaning import clean_inventory
    from shelfcast.sources import read_table
    streamed = I.run_clean_stream(spark, I.incoming_path(small_root), str(tmp_path / "c"))
    batch = clean_inventory(read_table(spark, small_root, "inventory_incoming").dropDuplicates(["record_id"]))
    assert _rows(streamed) == _rows(batch.select(*I.CLEAN_INCOMING_COLUMNS))
    assert streamed.where(F.col("record_id").isNull()).count() == 0


def test_upsert_stream_equals_batch_latest(spark, feed, tmp_path):
    folder, _ = feed
    clean = I.run_clean_stream(spark, folder, str(tmp_path / "c"), files_per_trigger=1)
    state = str(tmp_path / "state")
    stream = spark.readStream.schema(I.clean_incoming_schema()).option(
        "maxFilesPerTrigger", 100).parquet(str(tmp_path / "c/table"))
    I.run_stream(stream.writeStream.foreachBatch(I.upsert_current(spark, state)), state + "/checkpoint")
    assert _rows(I.current_state(spark, state)) == _rows(I.latest_per_key(clean))


def test_streams_keep_their_state_on_disk(spark, feed, tmp_path):
    """And leave the session's own settings as they were."""
    before = {key: spark.conf.get(key, None) for key in I.STATE_ON_DISK}
    records = I.file_stream(spark, feed[0], spark.read.parquet(feed[0]).schema, files_per_trigger=2)
    seen = []
    I.run_stream(records.dropDuplicates(["record_id"]).writeStream.foreachBatch(lambda rows, _: seen.append(rows.count())),
                 str(tmp_path / "checkpoint"))
    assert sum(seen) == spark.read.parquet(feed[0]).select("record_id").distinct().count()
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert before == {key: spark.conf.get(key, None) for key in I.STATE_ON_DISK}
