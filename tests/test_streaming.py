"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from lapsewise.features.monthly import with_month
from lapsewise.features.payments import first_last_values, payment_history
from lapsewise.functions.listening import weighted_plays
from lapsewise.operators.ids import encode_ids
from lapsewise.plans.study import ALL_DATES, Study
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.schemas import TABLE_SCHEMAS
from lapsewise.streaming import logs, payments
from lapsewise.streaming.inbox import read_parquet_stream
from tests.awkward import to_arrow_table, make_edge_case_tables
from tests.comparing import assert_rows_equal


class StreamHarness:
    """Manage an input directory for one table and repeatedly run a streaming job against it."""

    def __init__(self, spark, root, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.inbox = root / "inbox"
        self.root = root / "job"
        self.folder = str(root / "job")
        self.inbox.mkdir()

    def deliver(self, *batches):
        """Write each list of rows to a Parquet file and process all available input, one micro-batch per file."""
        for rows in batches:
            filename = f"{len(list(self.inbox.iterdir()))}.parquet"
            pyarrow.parquet.write_table(
                to_arrow_table(self.table, rows), self.inbox / filename
            )
        stream_df = read_parquet_stream(
            self.spark, str(self.inbox), TABLE_SCHEMAS[self.table], files_per_batch=1
        )
        self.job(stream_df, self.folder).awaitTermination()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a failure between writing and committing a batch."""
        commits_dir = self.root / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)

    def run_roughly(self):
        """Process v2 before v1, force a batch replay partway through, and return the output directory."""
        tables = make_edge_case_tables()
        v1_rows = tables[self.table]
        v2_rows = tables[self.table.replace("_v1", "_v2")]
        self.deliver(v2_rows, v1_rows[:400])
        self.lose_last_commit()
        self.deliver(v1_rows[400:])
        return self.folder


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return Study(spark, awkward_dir)


@pytest.fixture
def buckets_read(monkeypatch):
    """Record which keyed table bucket directories are read."""
    bucket_names = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        bucket_names.update(
            name
            for name in (path.rpartition("/")[2] for path in paths)
            if name.startswith("bucket=")
        )
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return bucket_names


def test_every_log_row_is_appended_or_quarantined_exactly_once(spark, study, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "user_logs_v1",
        lambda df, path: logs.start_rekeying(df, study.id_map, path),
    )
    output_dir = harness.run_roughly()
    rekeyed_df = encode_ids(study.logs(), study.id_map)
    assert_rows_equal(
        logs.read_rekeyed_logs(spark, output_dir),
        rekeyed_df.where(F.isnotnull("log_date")),
    )
    quarantined_df = logs.read_quarantined_logs(spark, output_dir)
    assert quarantined_df.count() == rekeyed_df.where(F.isnull("log_date")).count()
    assert quarantined_df.where("delivered_date = 20150229").count() > 0


def test_monthly_totals_include_late_rows_and_survive_compaction(
    spark, study, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "KeyedTable", partial(KeyedTable, max_changes=1))
    output_dir = StreamHarness(
        spark, tmp_path, "user_logs_v1", logs.start_monthly_usage
    ).run_roughly()
    agg_exprs = (
        F.count("*"),
        F.count_distinct("log_date"),
        F.sum(weighted_plays()),
        F.sum("num_unq"),
        F.max("log_date"),
    )
    expected_df = (
        with_month(study.logs(ALL_DATES)).groupBy("msno", "year_month").agg(*agg_exprs)
    )
    assert_rows_equal(logs.read_monthly_usage(spark, output_dir), expected_df)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_subscription_state_follows_event_order_not_arrival_order(
    spark, study, tmp_path
):
    output_dir = StreamHarness(
        spark, tmp_path, "transactions_v1", payments.start_subscription_state
    ).run_roughly()
    transactions_df = study.transactions(ALL_DATES)
    agg_exprs = [F.count("*"), F.sum("is_cancel"), F.sum("actual_amount_paid")]
    agg_exprs += [F.min("transaction_date"), F.max("membership_expire_date")]
    latest_df = first_last_values(transactions_df, "msno").select(
        "msno",
        "transaction_date",
        "membership_expire_date",
        "payment_method_id",
        "is_auto_renew",
        "is_cancel",
    )
    assert_rows_equal(
        payments.read_subscription_state(spark, output_dir),
        transactions_df.groupBy("msno").agg(*agg_exprs).join(latest_df, "msno"),
    )


@pytest.mark.usefixtures("at_scale")
def test_streaming_lapses_match_full_history_batch_result(spark, study, tmp_path):
    output_dir = StreamHarness(
        spark, tmp_path, "transactions_v1", payments.start_renewal_lapses
    ).run_roughly()
    reactivations_df = payment_history(study.transactions(ALL_DATES), "msno").where(
        "prev_churn"
    )
    expected_df = reactivations_df.select(
        "msno",
        F.date_sub("transaction_date", "memb_gap"),
        "transaction_date",
        "memb_gap",
    )
    assert_rows_equal(payments.read_renewal_lapses(spark, output_dir), expected_df)


def test_late_rows_update_and_retract_lapse(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "transactions_v1", payments.start_renewal_lapses
    )

    def ingest_and_read_lapses(*periods):
        harness.deliver(
            [("m", 1, 30, 99, 99, 1, paid_on, expiry, 0) for paid_on, expiry in periods]
        )
        return payments.read_renewal_lapses(spark, harness.folder)

    january = (20160101, 20160131)
    may = (20160501, 20160531)
    assert_rows_equal(
        ingest_and_read_lapses(january, may),
        [("m", date(2016, 1, 31), date(2016, 5, 1), 91)],
    )
    assert_rows_equal(
        ingest_and_read_lapses((20160201, 20160331)),
        [("m", date(2016, 3, 31), date(2016, 5, 1), 31)],
    )
    assert_rows_equal(ingest_and_read_lapses((20160331, 20160401)), [])


def test_single_member_batch_reads_one_history_bucket(spark, tmp_path, buckets_read):
    harness = StreamHarness(
        spark, tmp_path, "transactions_v1", payments.start_renewal_lapses
    )
    harness.deliver(
        make_edge_case_tables()["transactions_v1"],
        [("venue", 1, 30, 99, 99, 1, 20160101, 20160131, 0)],
    )
    assert len(buckets_read) == 1
