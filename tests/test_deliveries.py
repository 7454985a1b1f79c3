"""Streams that go on after new deliveries: grading, the training table, scoring and promotion."""

import os
import random

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.plans.cleaning_job import clean_table
from shelfcast.plans.workspace import stream_dir
from shelfcast.streaming import grading, incoming
from tests.conftest import assert_same_rows, duck_over

STREAMS = ["inventory_incoming", "incoming_forecasts", "incoming_labels"]


@pytest.fixture
def deliveries(small_root, tmp_path):
    """The tables under a root of their own, the streams as folders without files yet, and a
    function that delivers a part (0 to 3) of a stream."""
    root = tmp_path / "tables"
    root.mkdir()
    pq.write_table(pq.read_table(os.path.join(small_root, "inventory_raw.parquet")), root / "inventory_raw.parquet")
    tables = {name: pq.read_table(os.path.join(small_root, f"{name}.parquet")) for name in STREAMS}
    for name in STREAMS:
        (root / f"{name}.parquet").mkdir()

    def deliver(name, part):
        table = tables[name]
        step = (table.num_rows + 3) // 4
        pq.write_table(table.slice(part * step, step), root / f"{name}.parquet" / f"{part}.parquet")
    return str(root), deliver


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_grades_in_any_order_of_arrival(spark, small_root, deliveries):
    root, deliver = deliveries
    parts = [(name, part) for name in STREAMS for part in range(4)]
    random.Random(3).shuffle(parts)
    for i in range(0, 12, 4):
        for name, part in parts[i:i + 4]:
            deliver(name, part)
        found = grading.incoming_forecast_quality(spark, root)
    assert_same_rows(found, duck_over(small_root), grading.FORECAST_QUALITY_SQL)
    again = grading.incoming_forecast_quality(spark, root)
    assert _rows(again) == _rows(found)


def test_a_delivery_reads_only_its_own_files(spark, deliveries):
    root, deliver = deliveries
    deliver("inventory_incoming", 0)
    first = incoming.incoming_stream_clean(spark, root).count()
    folder = incoming.incoming_dir(spark, root)
    before = set(os.listdir(f"{folder.removeprefix('file:')}/clean/table"))
    deliver("inventory_incoming", 1)
    assert incoming.incoming_dir(spark, root) == folder
    assert incoming.incoming_stream_clean(spark, root).count() > first
    added = set(os.listdir(f"{folder.removeprefix('file:')}/clean/table")) - before
    rows = sum(spark.read.parquet(f"{folder}/clean/table/{name}").count() for name in added if name.startswith("batch"))
    assert 0 < rows <= pq.read_table(f"{root}/inventory_incoming.parquet/1.parquet").num_rows


def test_a_changed_file_starts_afresh(spark, deliveries):
    root, deliver = deliveries
    deliver("incoming_labels", 0)
    folder = stream_dir(spark, [f"{root}/incoming_labels.parquet"], "test")
    assert stream_dir(spark, [f"{root}/incoming_labels.parquet"], "test") == folder
    pq.write_table(pq.read_table(f"{root}/incoming_labels.parquet/0.parquet").slice(5), f"{root}/incoming_labels.parquet/0.parquet")
    assert stream_dir(spark, [f"{root}/incoming_labels.parquet"], "test") != folder


def _refreshed(clean, records, labels):
    """The training rows by plain loops."""
    known = {r.record_id: r.demand_forecast for r in labels if r.demand_forecast is not None}
    newest = {}
    for r in records:
        key = r.store_id, r.product_id, r.date_timestamp
        if r.record_id in known and None not in key:
            newest[key] = max(newest.get(key, r), r, key=lambda r: (r.received_at, r.record_id))
    rows = [(*r, "history") for r in clean if r.demand_forecast is not None and (r.store_id, r.product_id, r.date_timestamp) not in newest]
    rows += [tuple(known[r.record_id] if c == schemas.LABEL else r[c] for c in schemas.CLEAN_COLUMNS) + ("incoming",) for r in newest.values()]
    return sorted(rows, key=repr)

