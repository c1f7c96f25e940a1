"""Merges and streams tolerate restarts, replayed batches and out-of-order data."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_table_rows,
    write_parquet_file,
)
from zonecast.jobs import merges
from zonecast.jobs.locations import Locations
from zonecast.jobs.scoring import run_backfill
from zonecast.jobs.streams import STREAMS, run_stream
from zonecast.queries.catalog import QUERIES
from zonecast.queries.data_folder import DataFolder
from zonecast.sources.batch_tables import KeyedTable
from zonecast.streaming.runner import read_landed_stream


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def make_out_of_order_batches(df, key):
    """Split rows by key hash into three out-of-order batches, then repeat the first."""
    return [df.filter(pmod(F.hash(key), lit(3)) == n) for n in (2, 0, 1, 2)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], snapshot_every=2
    )
    assert table.read().collect() == []
    expected = {}
    for batch_id in range(6):
        updates = spark.range(batch_id, batch_id + 4).selectExpr(
            "id AS key", f"id + {batch_id} AS value"
        )
        table.upsert(updates, batch_id, remove_where=col("value") % 3 == 0)
        table.upsert(updates.withColumn("value", lit(-1)), batch_id)
        expected |= dict(updates.collect())
        assert sorted(table.read().collect()) == [
            kv for kv in expected.items() if kv[1] % 3
        ]


def test_snapshot_is_written_only_when_changes_reach_threshold(spark, tmp_path):
    def make_batch(count):
        return spark.range(0, count, 1, 1).selectExpr(
            "id AS key", "xxhash64(id) AS value"
        )

    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], snapshot_every=1
    )
    for count in (5000, 1, 1):
        table.upsert(make_batch(count))
    assert table.superseded_folders() == []
    table.upsert(make_batch(2000))
    superseded = table.superseded_folders()
    assert len(superseded) == 4 and table.read().count() == 5000
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path, settings):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], bucket_by=["key"]
    )
    for step, num_buckets in enumerate(["8", "5"]):
        settings({"spark.sql.shuffle.partitions": num_buckets})
        table.upsert(
            spark.range(0, 1000, step + 1).selectExpr("id AS key", f"{step}L AS value")
        )
    for key in (6, 7):
        actual = table.read(only=spark.range(1).selectExpr(f"int({key}) AS key"))
        assert actual.collect() == [(key, 1 - key % 2)]
        assert len({Path(file).parent for file in actual.inputFiles()}) == 2
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 13
    assert table.read(only=spark.range(0).toDF("key")).inputFiles() == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key long, value long", ["key"])
    table.upsert(spark.range(2).selectExpr("id AS key", "id AS value"))
    failing_df = spark.range(9).selectExpr(
        "id AS key", "if(id < 8, 7L, raise_error('x')) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert sorted(table.read().collect()) == [(0, 0), (1, 1)]
    table.upsert(spark.range(1).selectExpr("id AS key", "5L AS value"))
    assert sorted(table.read().collect()) == [(0, 5), (1, 1)]


def test_register_merge_is_order_independent_and_idempotent(spark, data, tmp_path):
    register = merges.DeclarationRegister(spark, str(tmp_path))
    for batch in make_out_of_order_batches(data.municipal(), "declaration_id"):
        register.merge(batch)
    assert_same_rows(
        register.read(), run_reference_sql(data.path, "declaration_register_upsert")
    )
    null_key_ids = {
        row["declaration_id"]
        for row in run_reference_sql(data.path, "municipal_load")
        if None in (row["declaration_type"], row["announced_date"])
    }
    quarantined_ids = [
        row.declaration_id for row in register.set_aside.read().collect()
    ]
    assert sorted(quarantined_ids) == sorted(null_key_ids)


def test_current_market_merge_is_order_independent_and_idempotent(
    spark, data, tmp_path
):
    market = merges.CurrentMarket(spark, str(tmp_path))
    for batch in make_out_of_order_batches(data.table("portal_pages"), "fetch_id"):
        market.merge(batch)
    assert_same_rows(
        market.read(), collect_rows(QUERIES["market_records_merge"](spark, data.path))
    )


def test_tier_history_resumes_after_the_last_merged_month(spark, data, tmp_path):
    monthly_scores = QUERIES["monthly_score_backfill"](spark, data.path)
    for cutoff in (
        "2024-02-01",
        "2024-02-01",
        "2024-07-01",
        "2030-01-01",
        "2024-03-01",
    ):
        history = merges.TierHistory(spark, str(tmp_path))
        history.merge(monthly_scores.filter(col("month_start") <= cutoff))
    assert_same_rows(history.read(), run_reference_sql(data.path, "zone_tier_history"))


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("declaration_register", "declaration_register_upsert"),
        ("tier_history", "zone_tier_history"),
    ],
)
def test_merge_job_is_idempotent(spark, data, tmp_path, name, statement):
    locations = Locations.under(data.path, str(tmp_path))
    if name == "tier_history":
        run_backfill(spark, locations)
    merges.run_merge(spark, locations, name)
    assert_same_rows(
        merges.run_merge(spark, locations, name),
        run_reference_sql(data.path, statement),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_before_or_after_write(
    spark, data, tmp_path, name
):
    build_stream, table = STREAMS[name]
    if name == "live_scores":
        build_stream = partial(
            build_stream, municipal=data.municipal(), history=data.history()
        )
    rows = read_table_rows(data.path, table)
    for part in range(3):
        write_parquet_file(
            tmp_path / "landed" / f"{part}.parquet", table, rows[part::3]
        )

    def make_job(location, files_per_batch):
        stream_df = read_landed_stream(
            spark, str(tmp_path / "landed"), table, files_per_batch
        )
        return build_stream(stream_df, str(tmp_path / location))

    interrupted_job = make_job("disturbed", 1)

    def fail_at_batch(failing_batch_id, after_write, batch, batch_id):
        if batch_id != failing_batch_id or after_write:
            interrupted_job.store(batch, batch_id)
        if batch_id == failing_batch_id:
            raise InterruptedError

    for failing_sink in (
        partial(fail_at_batch, 1, True),
        partial(fail_at_batch, 2, False),
    ):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(interrupted_job, store=failing_sink).catch_up(partitions=2)
    assert_same_rows(
        interrupted_job.catch_up(),
        collect_rows(make_job("at_once", 3).catch_up(partitions=2)),
    )


def test_failure_streak_orders_late_fetches_by_event_time(spark, tmp_path):
    locations = Locations.under(str(tmp_path / "data"), str(tmp_path / "out"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    # Per batch: HTTP statuses by day, and the expected failure streak once it is processed.
    batches = [
        ({2: 500, 4: 500, 6: 500}, 3),
        ({3: 200, 7: 500}, 3),
        ({1: 500, 8: 500}, 4),
    ]
    batches += [({9: 200, 5: 500, 10: 500}, 1)]
    for batch_id, (statuses, streak) in enumerate(batches):
        source = {"source_kind": "listing", "url": "u", "html": ""}
        fetches = (
            source
            | {
                "fetch_id": day,
                "fetched_at": datetime(2025, 1, day),
                "http_status": status,
            }
            for day, status in statuses.items()
        )
        write_parquet_file(
            f"{locations.portal_pages}/{batch_id}.parquet", "portal_pages", fetches
        )
        assert (
            run_stream(spark, locations, "source_health").first().failures_since_good
            == streak
        )
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_stream_job_processes_only_new_files(spark, awkward_dir, tmp_path):
    locations = Locations.under(str(tmp_path / "data"), str(tmp_path / "out"))
    rows = read_table_rows(awkward_dir, "market_metrics")
    for part in range(2):
        write_parquet_file(
            f"{locations.sample_market}/{part}.parquet", "market_metrics", rows[part::2]
        )
        windows = run_stream(spark, locations, "market_windows")
    assert_same_rows(windows, run_reference_sql(awkward_dir, "stream_market_windows"))


def test_stream_job_reads_single_file_table(spark, awkward_dir, tmp_path):
    lead = run_stream(spark, Locations.under(awkward_dir, str(tmp_path)), "zone_lead")
    assert_same_rows(lead, run_reference_sql(awkward_dir, "stream_zone_lead"))
