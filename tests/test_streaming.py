"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arrears.definitions import sql_definition
from arrears.jobs import streams
from arrears.sources.extracts import Extracts, stream_extract
from arrears.streaming.alerts import DebtorAlerts
from arrears.streaming.job import StreamJob
from arrears.streaming.loading import DebtorDimension, FactLoad, NatureTotals
from arrears.streaming.stalled import StalledCertificates
from arrears.streaming.updates import CurrentStatus, DailyStatusTotals, UpdateIngestion
from tests.comparison import assert_same_rows, fetch, query
from tests.frames import collect_row_set, collect_rows
from tests.made_up import (
    as_table,
    make_edge_case_tables,
    make_certificate,
    links,
    statuses,
    update,
)

YEAR_END = date(2025, 12, 31)

JOBS = {
    "stream_fact_load": ("certificates", FactLoad),
    "stream_nature_totals": ("certificates", NatureTotals),
    "stream_debtor_alerts": ("certificates", DebtorAlerts),
    "stream_update_intake": (
        "certificate_updates",
        lambda extracts, path: UpdateIngestion(extracts.spark, path),
    ),
    "stream_current_status": (
        "certificate_updates",
        lambda extracts, path: CurrentStatus(extracts.spark, path),
    ),
    "stream_daily_status_totals": ("certificate_updates", DailyStatusTotals),
    "stream_stalled_certificates": (
        "certificate_updates",
        partial(StalledCertificates, as_of=YEAR_END),
    ),
}


class Feed:
    """A file streaming source for one extract that reads one file per micro-batch."""

    def __init__(self, spark, source_dir: Path, name: str):
        self._name = name
        self._files = source_dir / f"{name}.parquet"
        self._files.mkdir()
        self.stream = stream_extract(spark, str(source_dir), name, files_per_batch=1)

    def deliver(self, *rows: dict) -> None:
        part_number = len(list(self._files.iterdir()))
        temp_file = self._files / f".part-{part_number}"
        pq.write_table(as_table(self._name, list(rows)), temp_file)
        temp_file.rename(self._files / f"part-{part_number}.parquet")


def run_with_interruptions(
    spark, source_dir: Path, table_name: str, make_job
) -> StreamJob:
    """Stream a table's rows in random order across three micro-batches, restarting the job twice.

    The job stops cleanly after the first batch, then fails after writing the second but before committing it.
    """
    rows = make_edge_case_tables()[table_name]
    random.Random(3).shuffle(rows)
    feed = Feed(spark, source_dir, table_name)
    feed.deliver(*rows[0::3])
    make_job().catch_up(feed.stream)
    feed.deliver(*rows[1::3])
    feed.deliver(*rows[2::3])

    failing_job = make_job()
    original_store = failing_job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("lost before the batch was committed")

    failing_job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="lost before"):
        failing_job.catch_up(feed.stream)
    job = make_job()
    job.catch_up(feed.stream)
    return job


@pytest.mark.parametrize("name", JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(spark, awkward_dir, tmp_path, name):
    table_name, make_job = JOBS[name]
    extracts = Extracts.from_parquet(spark, awkward_dir)
    job = run_with_interruptions(
        spark, tmp_path, table_name, lambda: make_job(extracts, str(tmp_path / "job"))
    )
    assert_same_rows(job.result(), query(awkward_dir, sql_definition(name)))
    if isinstance(job, DebtorAlerts):
        assert collect_row_set(job.alerts.read(), "idpessoa") == collect_row_set(
            job.result(), "idpessoa"
        )
    if isinstance(job, FactLoad):
        rejected_sql = "SELECT src_pos FROM certificate_row WHERE numcda IS NULL OR anoinscricao IS NULL OR overflows"
        assert collect_row_set(job.quarantine.read(), "src_pos") == set(
            fetch(awkward_dir, rejected_sql)
        )


def test_debtor_surrogate_key_is_stable_when_links_arrive_out_of_order(
    spark, empty_dir, tmp_path
):
    feed = Feed(spark, tmp_path, "debtor_links")
    job = DebtorDimension(
        Extracts.from_parquet(spark, empty_dir), str(tmp_path / "job")
    )
    feed.deliver({"src_pos": 50, "idpessoa": 9})
    job.catch_up(feed.stream)
    feed.deliver(*links((1, None), (1, 9)))
    feed.deliver(*links((2, None)))
    assert collect_row_set(
        job.catch_up(feed.stream), "id_pessoa_nk", "id_devedor_sk"
    ) == {(9, 1), (None, 2)}


def test_late_update_clears_stalled_flag(spark, extracts_dir, tmp_path):
    extracts = Extracts.from_parquet(
        spark, extracts_dir(debt_statuses=statuses("Cobrança", "Paga"))
    )
    feed = Feed(spark, tmp_path, "certificate_updates")
    job = StalledCertificates(extracts, str(tmp_path / "job"), YEAR_END)
    feed.deliver(
        update(1, 1, "2025-01-01"), update(2, 1, "2025-06-30", codsituacaocda=2)
    )
    assert collect_rows(job.catch_up(feed.stream)) == [
        (1, date(2025, 1, 1), date(2025, 6, 30), 180)
    ]
    feed.deliver(update(3, 1, "2025-04-01"))
    assert collect_rows(job.catch_up(feed.stream)) == []


def test_alert_is_written_once_in_batch_that_reaches_threshold(
    spark, extracts_dir, tmp_path
):
    extracts = Extracts.from_parquet(
        spark, extracts_dir(debtor_links=links((1, 7), (2, 7), (2, 7)))
    )
    feed = Feed(spark, tmp_path, "certificates")
    job = DebtorAlerts(extracts, str(tmp_path / "job"))
    alert_snapshots = []
    for row in (
        make_certificate(1, 99_999.99),
        make_certificate(1, 100_000.0),
        make_certificate(2, 5.0),
    ):
        feed.deliver(row)
        job.catch_up(feed.stream)
        alert_snapshots.append(collect_rows(job.alerts.read()))
    assert alert_snapshots == [[], [(7, 1, 100_000)], [(7, 1, 100_000)]]
    assert collect_rows(job.result()) == [(7, 2, 100_005)]


def test_starting_job_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_update_intake(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_new_stream_refuses_to_overwrite_existing_tables(spark, empty_dir, tmp_path):
    job = DebtorDimension(Extracts.from_parquet(spark, empty_dir), str(tmp_path))
    job.debtors.append(job.debtors.read())
    with pytest.raises(RuntimeError, match="use a new location"):
        job.start(stream_extract(spark, empty_dir, "debtor_links"))


def test_running_stream_processes_new_files(spark, tmp_path):
    feed = Feed(spark, tmp_path, "certificate_updates")
    job = CurrentStatus(spark, str(tmp_path / "job"))
    streaming_query = job.start(feed.stream, every="1 second")
    try:
        for row in (
            update(2, 1, "2025-02-01", codsituacaocda=5),
            update(1, 1, "2025-01-01"),
        ):
            feed.deliver(row, row)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_rows(job.result(), "numcda", "codsituacaocda", "update_count") == [
        (1, 5, 2)
    ]
