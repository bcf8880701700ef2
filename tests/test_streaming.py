"""Streams must give the batch result whatever the order of arrival, the size of batches and the restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.sources.schemas import ACCOUNT_TABLES, PARAMETERS_FEED, TREASURY_FEED
from riskloom.sources.tables import InputTables
from riskloom.streaming.accounts import stream_current_accounts, stream_run_monitor
from riskloom.streaming.batches import BatchKeys
from riskloom.streaming.loans import (
    stream_loan_ecl,
    stream_transfer_pricing,
    unmatched_rows,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import feed, loan
from tests.compare import assert_matches_statement

STREAMS = [
    stream_loan_ecl,
    stream_transfer_pricing,
    stream_run_monitor,
    stream_current_accounts,
]


def delete_last_commit(output_dir):
    """Leave the progress as a crash would, after a batch's output was written but before Spark noted it."""
    (commits,) = Path(output_dir).glob("*_progress/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_late_rows_repeats_and_a_crash_change_nothing(spark, inputs, output_dir, job):
    tables = generate_edge_case_tables()
    inputs.add(simulated_parameters=tables[PARAMETERS_FEED])

    def deliver(third):
        inputs.add(
            **{
                name: tables[name][third::3]
                for name in (*ACCOUNT_TABLES, TREASURY_FEED)
            }
        )

    deliver(0)
    assert_matches_statement(
        job(spark, inputs.path, output_dir), job.__name__, inputs.path
    )
    delete_last_commit(output_dir)
    deliver(1)
    deliver(2)
    assert_matches_statement(
        job(spark, inputs.path, output_dir, files_per_batch=1),
        job.__name__,
        inputs.path,
    )


@pytest.mark.parametrize("job", STREAMS)
def test_a_small_batch_after_a_large_one_writes_little(spark, inputs, output_dir, job):
    def rows_written_after(accounts):
        inputs.add(
            retail_loans=list(map(loan, accounts)),
            ftp_inputs=list(map(feed, accounts[::2])),
        )
        job(spark, inputs.path, output_dir)
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("*.parquet")
        )

    large = rows_written_after(range(2_000))
    assert large >= 2_000 and rows_written_after(range(2_000, 2_010)) - large <= 11


def test_a_batch_takes_only_its_own_accounts_from_a_stored_table(spark, inputs, capsys):
    inputs.add(
        retail_loans=[loan(1), loan(1)],
        ftp_inputs=[feed(number) for number in range(50)],
    )
    tables = InputTables(spark, inputs.path)
    narrowed = BatchKeys(tables.read("retail_loans")).narrow(tables.read(TREASURY_FEED))
    narrowed.explain()
    assert "Exchange hash" not in capsys.readouterr().out and narrowed.count() == 1


def test_matched_rows_stop_waiting_and_scratch_is_released(spark, inputs, output_dir):
    def waiting():
        stream_transfer_pricing(spark, inputs.path, output_dir)
        return sorted(
            row.account_id for row in unmatched_rows(spark, output_dir).read().collect()
        )

    inputs.add(
        retail_loans=[loan(number) for number in range(10)],
        ftp_inputs=[feed(0), feed(10)],
    )
    assert waiting() == list(range(1, 11))
    inputs.add(retail_loans=[loan(10), loan(0), loan(2)], ftp_inputs=[feed(1)])
    assert waiting() == list(range(2, 10))
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))
