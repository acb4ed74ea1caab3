"""Stream jobs equal their batch counterparts across several files, batches and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import feed, incidents, keyed, reports, request_log, store
from roadwatch.streaming import jobs
from tests.conftest import rows_of


def _split(spark, folder, table, order, parts):
    """Land a table as ``parts`` files in ascending ``order``; returns (land folder, file count)."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    root = tempfile.mkdtemp(prefix="land-")
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{root}/{table}.parquet/chunk{i:03d}")
    return root


def _land_two_phases(spark, folder, table, order, parts=4):
    """A landing folder whose first half of files exists now; the second half is returned for later."""
    full = _split(spark, folder, table, order, parts)
    live = tempfile.mkdtemp(prefix="live-")
    for i in range(parts // 2):
        shutil.copytree(f"{full}/{table}.parquet/chunk{i:03d}", f"{live}/{table}.parquet/chunk{i:03d}")

    def land_rest():
        for i in range(parts // 2, parts):
            shutil.copytree(f"{full}/{table}.parquet/chunk{i:03d}", f"{live}/{table}.parquet/chunk{i:03d}")
    return live, land_rest


@pytest.fixture
def state():
    return tempfile.mkdtemp(prefix="state-")


def test_incidents_stream_equals_batch_after_restart(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "alert_log", "seq")
    jobs.run_streaming_incidents(spark, live, state, max_files=1)
    land_rest()
    got = jobs.run_streaming_incidents(spark, live, state, max_files=1)
    again = jobs.run_streaming_incidents(spark, live, state, max_files=1)
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    want = reports.incidents_by_district(incidents.incidents_from_alert_log(log))
    assert rows_of(got.collect()) == rows_of(want.collect()) == rows_of(again.collect())


def test_incidents_stream_with_compaction_equals_batch(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "alert_log", "seq", parts=6)
    jobs.run_streaming_incidents(spark, live, state, max_files=1, compact_every=2)
    land_rest()
    got = jobs.run_streaming_incidents(spark, live, state, max_files=1, compact_every=2)
    assert len(os.listdir(f"{state}/incidents/compacted")) == 3
    log = spark.read.parquet(f"{folder}/alert_log.parquet")
    want = reports.incidents_by_district(incidents.incidents_from_alert_log(log))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_ingest_stream_inserts_each_uuid_once(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "alert_log", "seq")
    spark.read.parquet(f"{folder}/stored_alerts.parquet").write.parquet(f"{live}/stored_alerts.parquet")
    jobs.run_continuous_ingest(spark, live, state, max_files=1, compact_every=3)
    land_rest()
    got = jobs.run_continuous_ingest(spark, live, state, max_files=1, compact_every=3)
    want = store.load_store(spark.read.parquet(f"{folder}/alert_log.parquet"),
                            spark.read.parquet(f"{folder}/stored_alerts.parquet"))
    cols = ["uuid", "type", "subtype", "street", "nearBy", "location", "pubMillis", "inserted"]
    assert got.count() == got.select("uuid").distinct().count()
    assert rows_of(got.select(*cols).collect()) == rows_of(want.select(*cols).collect())
    assert len(os.listdir(f"{state}/snapshots")) == 4


def test_cache_statistics_stream_equals_batch(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "search_requests", "seq")
    jobs.run_cache_statistics(spark, live, state, max_files=1)
    land_rest()
    got = jobs.run_cache_statistics(spark, live, state, max_files=1)
    want = request_log.cache_statistics(spark.read.parquet(f"{folder}/search_requests.parquet"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_live_records_stream_equals_batch(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "cache_writes", "seq")
    jobs.run_live_records(spark, live, state, max_files=1)
    land_rest()
    got = jobs.run_live_records(spark, live, state, max_files=1)
    writes = spark.read.parquet(f"{folder}/cache_writes.parquet")
    want = keyed.live_records(writes, writes.select(F.max("ts_ms")).scalar())
    assert rows_of(got.collect()) == rows_of(want.collect())


def _online_flags(rows, ttl_ms):
    open_by_key, out = {}, {}
    for key, ts, seq in sorted(rows, key=lambda r: r[2]):
        o = open_by_key.get(key)
        if o is None or ts >= o + ttl_ms:
            open_by_key[key], out[seq] = ts, False
        else:
            out[seq] = True
    return out


def test_repeat_flag_stream_follows_arrival_order(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "search_requests", "seq")
    jobs.run_repeat_flags(spark, live, state, max_files=1)
    land_rest()
    got = {r.seq: r.repeat for r in jobs.run_repeat_flags(spark, live, state, max_files=1).collect()}
    reqs = request_log.keyed_requests(spark.read.parquet(f"{folder}/search_requests.parquet"))
    want = _online_flags([(r.clave, r.ts_ms, r.seq) for r in reqs.collect()], 300_000)
    assert got == want


def test_feed_stream_equals_batch(spark, folder, state):
    live, land_rest = _land_two_phases(spark, folder, "feed_responses", "response_id")
    jobs.run_feed_unpack(spark, live, state, max_files=1)
    land_rest()
    got = jobs.run_feed_unpack(spark, live, state, max_files=1)
    want = feed.conformed_alerts(spark.read.parquet(f"{folder}/feed_responses.parquet"))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_replayed_batch_adds_nothing_and_crashed_writes_are_ignored(spark):
    from roadwatch.streaming.ledger import BatchLedger
    root = tempfile.mkdtemp(prefix="ledger-")
    ledger = BatchLedger(spark, root)
    rows = spark.createDataFrame([("a",), ("b",)], "uuid string")
    assert ledger.write(rows, 0) is True
    assert ledger.write(rows, 0) is False
    assert BatchLedger(spark, root).write(rows, 0) is False
    # An attempt that never committed: data files but no success marker.
    crashed = f"{root}/batch={1:012d}/attempt=crashed"
    rows.write.parquet(crashed)
    os.remove(f"{crashed}/_SUCCESS")
    assert sorted(r.uuid for r in BatchLedger(spark, root).read("uuid string").collect()) == ["a", "b"]
    assert BatchLedger(spark, root).write(rows.limit(1), 1) is True
    assert BatchLedger(spark, root).read("uuid string").count() == 3
