"""Tests that output partitioned by ID is consistent across partition sizes and filesystems."""

from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from tests.support import snapshot_files, read_csv_rows
from zonecast.session import HOT_KEY_MIN_ROWS_CONF
from zonecast.sources.csv_tables import CSV_DIALECT
from zonecast.sources.keyed_folders import PartitionWriter


def numbers(spark, row_counts: dict[int | None, int]):
    rows = [
        (owner, n) for owner, row_count in row_counts.items() for n in range(row_count)
    ]
    return spark.createDataFrame(rows, "owner bigint, n int")


def read_numbers_by_owner(location: Path) -> dict[str, list[int]]:
    return {
        folder.name.removeprefix("owner="): [
            int(row["n"]) for row in read_csv_rows(folder)
        ]
        for folder in location.glob("owner=*")
    }


@pytest.fixture
def odd_rows(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    # Synthetic edge-case values.
    names = [
        None,
        "",
        " edge ",
        'say "so"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "C:\\",
        "#1",
        "₹ घर",
    ]
    values = [None, 1e-7, 12345678.9, -0.0, float("nan"), float("inf")]
    rows = [
        (owner, name, n, values[n % len(values)])
        for owner in (-1, 0, 1 << 40)
        for n, name in enumerate(names)
    ]
    return spark.createDataFrame(rows, "owner bigint, name string, n int, value double")


def test_csv_output_matches_spark_writer_byte_for_byte(odd_rows, tmp_path):
    def read_partition_bytes(location: Path) -> dict[str, bytes]:
        return {
            part.parent.name: part.read_bytes() for part in location.glob("*/part-*")
        }

    actual_dir = tmp_path / "100% odd name"
    expected_dir = tmp_path / "expected"
    PartitionWriter(str(actual_dir), "owner", ["n"]).csv(odd_rows, CSV_DIALECT)
    writer = (
        odd_rows.coalesce(1)
        .sortWithinPartitions("owner", "n")
        .write.partitionBy("owner")
    )
    writer.csv(str(expected_dir), lineSep="\n", **CSV_DIALECT)
    assert (
        read_partition_bytes(actual_dir) == read_partition_bytes(expected_dir)
        and len(read_partition_bytes(actual_dir)) == 3
    )


def test_parquet_round_trip_preserves_schema_and_rows(spark, odd_rows, tmp_path):
    PartitionWriter(str(tmp_path), "owner").parquet(odd_rows)
    actual_df = spark.read.parquet(str(tmp_path)).select(*odd_rows.columns)
    assert actual_df.dtypes == odd_rows.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, odd_rows.collect())
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_partition_overwrite_leaves_no_stale_rows(
    spark, settings, tmp_path, broadcast_limit
):
    settings(
        {
            HOT_KEY_MIN_ROWS_CONF: "5",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    writer = PartitionWriter(str(tmp_path), "owner", [desc("n")])
    writer.csv(numbers(spark, {1: 40, 2: 3, 3: 3, 4: 2}), CSV_DIALECT)
    writer.csv(numbers(spark, {1: 2, 2: 40, 3: 1}), CSV_DIALECT)
    descending = list(range(39, -1, -1))
    assert read_numbers_by_owner(tmp_path) == {
        "1": [1, 0],
        "2": descending,
        "3": [0],
        "4": [1, 0],
    }
    assert len(list(tmp_path.glob("owner=2/part-*"))) > 1


def test_orphaned_temp_file_does_not_block_later_writes(spark, tmp_path):
    writer = PartitionWriter(str(tmp_path), "owner", ["n"])
    writer.parquet(numbers(spark, {1: 3}))
    (tmp_path / "owner=1" / ".draft-lost").write_bytes(b"PAR1")
    snapshot = snapshot_files(tmp_path)
    writer.parquet(numbers(spark, {1: 3}))
    assert snapshot_files(tmp_path) == snapshot
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("mounted", [True, False])
def test_full_overwrite_replaces_all_partitions_and_writes_success_marker(
    spark, tmp_path, mounted
):
    output_dir = tmp_path / "stored"
    viewfs_uri = f"viewfs://folders{int(mounted)}/data/stored"
    mount_conf_key = f"fs.viewfs.mounttable.folders{int(mounted)}.link./data"
    spark._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
    writer = PartitionWriter(
        str(output_dir) if mounted else viewfs_uri, "owner", ["n"], keep_others=False
    )
    writer.csv(numbers(spark, {1: 3, 2: 3}), CSV_DIALECT)
    writer.csv(numbers(spark, {2: 2, None: 1}), CSV_DIALECT)
    assert read_numbers_by_owner(output_dir) == {
        "2": [0, 1],
        "__HIVE_DEFAULT_PARTITION__": [0],
    }
    assert (output_dir / "_SUCCESS").exists()
