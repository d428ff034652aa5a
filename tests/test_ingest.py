"""Tests for CSV ingestion: output datasets, idempotency and restarts."""

import logging
import re
from datetime import date
from pathlib import Path

import pytest

from lapsewise.jobs import ingest
from lapsewise.operators.ids import decode_ids
from lapsewise.plans.study import Study
from lapsewise.sources.outputs import COMMIT_METADATA_FILE
from tests.awkward import make_edge_case_tables, write_csv_tables
from tests.comparing import assert_rows_equal, get_file_mtimes


@pytest.fixture(scope="module")
def current(spark, awkward_csv_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("current")
    return (
        output_dir,
        ingest.ingest_current_release(
            spark, awkward_csv_dir, str(output_dir)
        ).collect(),
    )


def assert_datasets(spark, output_dir, study, sources, summary):
    id_map = ingest.read_id_map(spark, str(output_dir / ingest.ID_MAP))
    assert_rows_equal(id_map, study.id_map)
    for name, rows_in, rows_out, *_ in summary:
        actual = ingest.read_dataset(spark, str(output_dir), name)
        expected = sources[name].join(id_map, "msno", "semi").collect()
        assert actual.columns[-1] == "new_id"
        assert_rows_equal(decode_ids(actual, id_map), expected)
        assert (rows_in, rows_out) == (sources[name].count(), len(expected))
    assert {row.dataset for row in summary} == set(sources)


def test_current_release_decodes_to_source_rows_for_cohort_members(
    spark, awkward_dir, current
):
    study, (output_dir, summary) = Study(spark, awkward_dir), current
    sources = {name: study.table(f"{name}_v2") for name in ("members", "train", "test")}
    sources |= {"transactions": study.transactions(), "user_logs": study.logs()}
    assert_datasets(spark, output_dir, study, sources, summary)


@pytest.mark.usefixtures("at_scale")
def test_first_release_uses_separate_id_map(
    spark, awkward_dir, awkward_csv_dir, tmp_path
):
    study = Study(spark, awkward_dir, population=("train_v1", "test_v1"))
    summary = ingest.ingest_first_release(
        spark, awkward_csv_dir, str(tmp_path)
    ).collect()
    assert_datasets(
        spark,
        tmp_path,
        study,
        {name: study.table(f"{name}_v1") for name in ingest.DATASETS},
        summary,
    )


def test_rerun_does_not_read_input_or_rewrite_output(spark, current):
    output_dir, summary = current
    mtimes_before = get_file_mtimes(output_dir)
    assert_rows_equal(
        ingest.ingest_current_release(
            spark, str(output_dir / "no such input"), str(output_dir)
        ),
        summary,
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_restart_rewrites_only_uncommitted_dataset(spark, awkward_csv_dir, current):
    output_dir, summary = current
    (output_dir / "user_logs" / COMMIT_METADATA_FILE).unlink()
    next((output_dir / "user_logs").rglob("part-*")).write_text("cut short")
    members_mtimes = get_file_mtimes(output_dir / "members")
    assert_rows_equal(
        ingest.ingest_current_release(spark, awkward_csv_dir, str(output_dir)), summary
    )
    assert get_file_mtimes(output_dir / "members") == members_mtimes


@pytest.mark.parametrize("forced", [True, False])
def test_rebuilding_id_map_invalidates_all_datasets(
    spark, awkward_csv_dir, current, forced
):
    output_dir, summary = current
    if not forced:
        (output_dir / ingest.ID_MAP / COMMIT_METADATA_FILE).unlink()
    mtimes_before = {
        name: get_file_mtimes(output_dir / name) for name in ingest.DATASETS
    }
    assert_rows_equal(
        ingest.ingest_current_release(
            spark, awkward_csv_dir, str(output_dir), force=forced
        ),
        summary,
    )
    assert all(
        get_file_mtimes(output_dir / name) != mtimes
        for name, mtimes in mtimes_before.items()
    )


@pytest.mark.parametrize(
    "run", [ingest.ingest_current_release, ingest.ingest_first_release]
)
def test_resumed_forced_run_on_new_input_matches_uninterrupted_run(
    spark, awkward_csv_dir, tmp_path, monkeypatch, run
):
    def raise_interrupted(*_):
        raise InterruptedError

    truncated_tables = {
        name: rows[: len(rows) // 2] for name, rows in make_edge_case_tables().items()
    }
    new_csv_dir = write_csv_tables(truncated_tables, tmp_path)
    output_dir = str(tmp_path / "stopped")
    run(spark, awkward_csv_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "store_rekeyed", raise_interrupted)
        run(spark, new_csv_dir, output_dir, force=True)
    assert_rows_equal(
        run(spark, new_csv_dir, output_dir),
        run(spark, new_csv_dir, str(tmp_path / "unbroken"), force=True),
    )


def test_snapshot_read_prunes_later_log_partitions(spark, current, capsys):
    ingest.read_dataset(spark, str(current[0]), "user_logs", date(2016, 2, 29)).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ <= 201602", capsys.readouterr().out
    )


def test_append_transaction_releases_logs_row_counts(
    spark, awkward_dir, awkward_csv_dir, tmp_path, caplog
):
    old_path, new_path = (
        str(Path(awkward_csv_dir, f"transactions_{suffix}.csv"))
        for suffix in ("v1", "v2")
    )
    with caplog.at_level(logging.INFO, "lapsewise"):
        appended = ingest.append_transaction_releases(
            spark, old_path, new_path, str(tmp_path / "all")
        ).collect()
    assert_rows_equal(appended, Study(spark, awkward_dir).transactions())
    assert (
        f"900 old rows, {len(appended) - 900} new, {len(appended)} appended"
        in caplog.text
    )


def test_member_recovery_is_idempotent_and_preserves_id_map(
    spark, awkward_dir, current, tmp_path
):
    study = Study(spark, awkward_dir)
    id_map_path = current[0] / ingest.ID_MAP
    sources = (
        study.table("train_v1"),
        study.table("members_v1"),
        study.transactions(),
        study.logs(),
    )
    id_map_mtimes = get_file_mtimes(id_map_path)
    recovered = ingest.recover_dropped_members(
        *sources, str(id_map_path), str(tmp_path)
    ).collect()
    output_mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(
        ingest.recover_dropped_members(*sources, str(id_map_path), str(tmp_path)),
        recovered,
    )
    assert (get_file_mtimes(id_map_path), get_file_mtimes(tmp_path)) == (
        id_map_mtimes,
        output_mtimes,
    )
    assert (
        spark.read.parquet(str(tmp_path / "added_user_logs")).count()
        == sum(row.log_rows for row in recovered)
        > 0
    )


def test_shard_summary_reports_row_and_file_counts(spark, awkward_dir, tmp_path):
    raw_logs = Study(spark, awkward_dir).raw("user_logs_v1")
    summary = ingest.split_user_logs(raw_logs, str(tmp_path / "shards"), 1000).first()
    assert (summary.row_count, summary.files, summary.largest_file_rows) == (
        2500,
        3,
        1000,
    )
