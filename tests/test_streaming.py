"""Streams over files that arrive in several batches, with restarts between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargoline.operators import updates
from cargoline.operators.cleaning import clean_order_lines
from cargoline.plans import queries as Q
from cargoline.sources.steps import stream_folder
from cargoline.sources.storage import run_folder
from cargoline.sources.tables import read_export, read_updates
from cargoline.streaming.ingest import ingest_summary, start_export_ingest
from cargoline.streaming.updates import (
    compact_current_status,
    dedup_updates,
    late_rate_by_day,
    read_current_status,
    read_update_stream,
    upsert_current_status,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def feed_dir(spark, data_dir):
    return data_dir("sf0.01")


def arrivals(spark, feed_dir, n=3):
    root = run_folder(spark, "test_feed")
    feed = read_updates(spark, feed_dir)
    cuts = feed.approxQuantile("update_id", [i / n for i in range(1, n)], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    parts = [feed.where((F.col("update_id") > lo) & (F.col("update_id") <= hi)) for lo, hi in zip(edges[:-1], edges[1:])]
    return root, feed, parts


def test_dedup_across_restarts_equals_distinct_rows(spark, feed_dir):
    root, feed, parts = arrivals(spark, feed_dir)
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        if i == 1:
            parts[0].limit(50).write.mode("append").parquet(landing)  # a late re-delivery of old messages
        dedup_updates(read_update_stream(spark, landing), out, ckpt)
    got = spark.read.parquet(out)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in feed.distinct().collect()], "dedup")


@pytest.mark.parametrize("query", [Q.dedup_order_updates, Q.stream_order_updates, Q.quarantine_order_updates, Q.stream_late_rate_by_day])
def test_a_second_call_goes_on_where_the_first_stood(spark, data_dir, query):
    first = query(spark, data_dir("sf0.001"))
    files, found = sorted(first.inputFiles()), [tuple(r) for r in first.collect()]
    again = query(spark, data_dir("sf0.001"))
    assert sorted(again.inputFiles()) == files
    assert_same_rows([tuple(r) for r in again.collect()], found, query.__name__)


@pytest.mark.parametrize("query", [Q.dedup_order_updates, Q.stream_order_updates, Q.quarantine_order_updates, Q.apply_updates_to_fact])
def test_a_feed_in_several_files_is_read_whole(spark, data_dir, query):
    folder = run_folder(spark, "test_parts")
    for table, read in (("order_export", read_export), ("order_updates", read_updates)):
        read(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    got, want = ([tuple(r) for r in query(spark, d).collect()] for d in (folder, data_dir("sf0.001")))
    assert want
    assert_same_rows(got, want, query.__name__)


def test_a_grown_feed_gets_its_own_stream(spark, feed_dir):
    root, _, parts = arrivals(spark, feed_dir)
    folders = []
    for part in parts[:2]:
        part.write.mode("append").parquet(f"{root}/feed")
        feed = spark.read.parquet(f"{root}/feed")
        folders.append([stream_folder(spark, "test", feed) for _ in range(2)])
    assert folders[0][0] == folders[0][1] != folders[1][0]


def test_current_status_across_batches_equals_batch_view(spark, feed_dir):
    root, feed, parts = arrivals(spark, feed_dir)
    export = read_export(spark, feed_dir)
    known = updates.known_lines(export)
    landing = f"{root}/landing"
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        store = upsert_current_status(read_update_stream(spark, landing), known, f"{root}/current",
                                      f"{root}/quarantine", f"{root}/ckpt")
        if i == 1:
            compact_current_status(store)  # later batches land on top of a snapshot
    got = read_current_status(store).select(*updates.CURRENT_STATUS_COLUMNS)
    assert len(store.committed()) == 2
    want = updates.stream_status(feed, export).select(*updates.CURRENT_STATUS_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "current status")


def test_daily_late_rate_over_batches_counts_every_message(spark, feed_dir):
    root, feed, parts = arrivals(spark, feed_dir, n=4)
    known = updates.known_lines(read_export(spark, feed_dir))
    landing = f"{root}/landing"
    for part in parts:
        part.write.mode("append").parquet(landing)
    result = late_rate_by_day(read_update_stream(spark, landing, max_files_per_trigger=2), known, feed,
                              f"{root}/days", f"{root}/ckpt")
    want = Q.stream_late_rate_by_day(spark, feed_dir)
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in want.collect()], "late by day")
    assert result.select("event_day").distinct().count() == result.count()


def test_export_ingest_across_arrivals_equals_batch_cleaning(spark, data_dir):
    folder = data_dir("sf0.001")
    root = run_folder(spark, "test_ingest")
    export = read_export(spark, folder)
    landing, staging, ckpt = f"{root}/landing", f"{root}/staging", f"{root}/ckpt"
    halves = [export.where(F.col("order_item_id") % 2 == k) for k in (0, 1)]
    for part in [*halves, export.limit(20)]:  # the last arrival re-sends lines already ingested
        part.write.mode("append").parquet(landing)
        start_export_ingest(spark, landing, staging, ckpt).awaitTermination()
    got = spark.read.parquet(staging)
    want = clean_order_lines(export)
    assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()], [tuple(r) for r in want.collect()],
                     "ingest")
    summary = ingest_summary(spark, landing, staging).collect()[0]
    assert summary.n_rows == summary.n_distinct == want.count()
    assert summary.repeats_dropped == export.count() + 20 - want.count()
