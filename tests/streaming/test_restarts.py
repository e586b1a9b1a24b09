"""Test that streaming queries neither lose nor duplicate records across restarts."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedwharf.feeds import CARS
from feedwharf.sources.tables import LINE_SCHEMA
from feedwharf.streaming.sources import read_folder_stream
from feedwharf.streaming.tables import DailyPrices, LatestPrices, TypedRecords
from tests import tables
from tests.support import row_multiset, values


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def lines(spark, inbox):
    return read_folder_stream(spark, str(inbox), LINE_SCHEMA)


def deliver_file(inbox, file_no, raw_lines):
    """Add a file to the inbox atomically so that a running stream never reads a partial file."""
    temp_file = inbox.parent / "draft.parquet"
    tables.write_table(
        temp_file,
        "car_lines",
        tables.line_rows({str(file_no): raw_lines}, 100 * file_no),
    )
    temp_file.rename(inbox / f"{file_no}.parquet")


def uncommit_batch(path, batch_id):
    """Delete a batch's commit log entry to simulate a crash just after its rows were written."""
    Path(path, "_checkpoint", "commits", str(batch_id)).unlink()
    Path(path, "_checkpoint", "commits", f".{batch_id}.crc").unlink()


def test_table_and_quarantine_stay_consistent_after_batch_replay(
    spark, inbox, lines, out
):
    table = TypedRecords(spark, out, CARS)
    # The truncated line is synthetic test data.
    deliver_file(inbox, 1, ['{"Name":"a"}', '{"Name":', "", None])
    table.start(lines).awaitTermination()
    uncommit_batch(out, 0)
    deliver_file(inbox, 2, ['{"Name":"a"}'])
    table.start(lines).awaitTermination()

    accepted_df, quarantined_df = table.read()
    assert values(accepted_df, "line_id") == [100, 200]
    assert values(quarantined_df, "line_id") == [101]


def test_batch_replay_is_idempotent_and_late_quotes_are_counted(
    spark, inbox, lines, out
):
    deliver_file(inbox, 1, ["header", "A,Mar 7 2022,1", "A,Dec 2 2024,5"])
    DailyPrices(spark, out).start(lines).awaitTermination()
    uncommit_batch(out, 0)
    deliver_file(inbox, 2, ["header", "A,Mar 7 2022,3"])
    DailyPrices(spark, out).start(lines).awaitTermination()

    assert row_multiset(DailyPrices(spark, out).read()) == Counter(
        [
            ("A", date(2022, 3, 7), 2, 1.0, 3.0, 2.0),
            ("A", date(2024, 12, 2), 1, 5.0, 5.0, 5.0),
        ]
    )


def test_running_stream_applies_corrections_and_ignores_older_quotes(
    spark, inbox, lines, out
):
    table = LatestPrices(spark, out)
    deliver_file(inbox, 1, ["header", "A,Mar 7 2024,1", "B,Mar 7 2024,1"])
    query = table.start(lines, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver_file(inbox, 2, ["header", "A,Mar 7 2024,2", "B,Mar 6 2024,2"])
        while query.lastProgress.batchId < 1:
            query.processAllAvailable()
    finally:
        query.stop()

    assert dict(table.read().select("symbol", "price").collect()) == {
        "A": 2.0,
        "B": 1.0,
    }


def test_stream_fails_on_glob_characters_in_file_name(spark, inbox, lines, out):
    deliver_file(inbox, 1, ["{}"])
    (inbox / "1.parquet").rename(inbox / "copy[1].parquet")
    with pytest.raises(StreamingQueryException, match="Rename the file"):
        TypedRecords(spark, out, CARS).start(lines).awaitTermination()
