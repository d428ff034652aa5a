"""Tests for CSV I/O, restartable outputs, keyed tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from lapsewise.sources import csv_files, schemas
from lapsewise.sources.exports import Exports
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import (
    COMMIT_METADATA_FILE,
    write_csv_shards,
    write_parquet,
    write_table,
)
from lapsewise.sources.scratch import (
    materialize,
    new_scratch_path,
    get_app_checkpoint_dir,
)
from tests.comparing import assert_rows_equal


def write_csv_file(directory: Path, text: str, filename: str = "file.csv") -> str:
    (directory / filename).write_text(text)
    return str(directory / filename)


@pytest.mark.parametrize(
    "table", ["members_v1", "members_v2", "train_v1", "transactions_v1", "user_logs_v1"]
)
def test_tables_round_trip_through_csv(spark, awkward_dir, tmp_path, table):
    source_df = Exports(spark, awkward_dir).table(table)
    path = str(tmp_path / "copy")
    csv_files.write_csv(source_df.repartition(3), path)
    assert_rows_equal(
        csv_files.read_csv(spark, path, schemas.TABLE_SCHEMAS[table]),
        source_df,
        rel=0,
        abs_=0,
    )


def test_columns_are_resolved_by_name_in_raw_and_rekeyed_files(spark, tmp_path):
    header = "registration_init_time,note,bd,gender,city,registered_via,new_id"
    path = write_csv_file(tmp_path, f"{header}\n20150229,x,1988,,3,7,12\n")
    members_df = csv_files.read_members(spark, path)
    assert members_df.columns == [
        "city",
        "bd",
        "gender",
        "registered_via",
        "registration_init_time",
        "new_id",
    ]
    assert_rows_equal(members_df, [(3, 1988, None, 7, None, 12)])


def test_read_logs_accepts_date_as_alias_for_log_date(spark, tmp_path):
    header = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs"
    path = write_csv_file(tmp_path, f"{header}\na ,20170101,1,2,3,4,5,6,\n")
    assert_rows_equal(
        csv_files.read_logs(spark, path),
        [("a ", date(2017, 1, 1), 1, 2, 3, 4, 5, 6, None)],
    )


def test_missing_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="is_churn"):
        csv_files.read_cohort(spark, write_csv_file(tmp_path, "msno\na\n"))


def test_field_type_mismatch_raises(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv_files.read_cohort(
            spark, write_csv_file(tmp_path, "msno,is_churn\na,yes\n")
        ).collect()


def test_inconsistent_headers_in_directory_raise(spark, tmp_path):
    write_csv_file(tmp_path, "msno,is_churn\n1,0\n", "a.csv")
    write_csv_file(tmp_path, "is_churn,msno\n1,0\n", "b.csv")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_cohort(spark, str(tmp_path)).collect()


def test_shards_are_bounded_complete_and_written_once(spark, tmp_path):
    output_dir = tmp_path / "shards"
    first_result = write_csv_shards(
        spark.range(25, numPartitions=2), str(output_dir), rows_per_file=4
    )
    assert write_csv_shards(spark.range(1), str(output_dir)) == first_result
    shards = [path.read_text().split() for path in output_dir.glob("*.csv")]
    assert all(lines[0] == "id" and len(lines) <= 5 for lines in shards)
    assert sorted(int(line) for lines in shards for line in lines[1:]) == list(
        range(25)
    )


def test_output_is_rewritten_only_if_forced_stale_or_uncommitted(spark, tmp_path):
    path = str(tmp_path / "table")
    assert write_table(spark.range(1), path).count() == 1
    assert write_table(spark.range(2), path).count() == 1
    assert write_table(spark.range(3), path, force=True).count() == 3
    assert write_table(spark.range(4), path, made_from=["newer input"]).count() == 4
    Path(path, COMMIT_METADATA_FILE).unlink()
    assert write_table(spark.range(5), path, made_from=["newer input"]).count() == 5


@pytest.mark.parametrize("write", [csv_files.write_csv, write_parquet])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = write_csv_file(tmp_path, "not an output")
    for path in (unrelated_file, str(tmp_path)):
        with pytest.raises(FileExistsError, match="file.csv"):
            write(spark.range(1), path)
    assert Path(unrelated_file).read_text() == "not an output"


def test_keyed_table_keeps_latest_row_after_compaction_and_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], max_changes=2)
    expected = {}
    assert table.read() is None
    for version in (0, 1, 2, 3, 3, 4):
        changes = {version % 3: version, 9: version}
        table.upsert(
            create_small_dataframe(spark, changes.items(), "key int, value int"),
            version,
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert [
        path.parent.parent.name
        for path in (tmp_path / "table").glob("*/merged/bucket=*")
    ] == ["3"]
    assert_rows_equal(table.read(before=1), [(0, 0), (9, 0)])


def test_lookup_reads_only_buckets_for_requested_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.replace(spark.range(500).selectExpr("id", "0 AS value"), 1)
    table.upsert(spark.range(250).selectExpr("id", "1 AS value"), 2)
    matched_df = table.look_up(spark.range(7, 8))
    assert_rows_equal(matched_df, [(7, 1)])
    assert len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1


def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.replace(spark.range(2), 1)
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(9).where("assert_true(id < 8, 'stopped') IS NULL"), 2)
    assert table.latest_version() == 1
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_scratch_storage_uses_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
