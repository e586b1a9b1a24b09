import gzip
import os
from datetime import UTC, datetime

import pytest

from feedwharf.errors import MissingLocationError
from feedwharf.plans.deliveries.audits import input_manifest_audit
from feedwharf.sources.archive import archive_new_files, archive_new_texts
from tests import tables
from tests.support import settings, read_parquet_rows, values, write_lines


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def content(archive_path):
    """Return each archived file's lines, asserting unique IDs and consecutive line numbers."""
    rows = sorted(read_parquet_rows(archive_path), key=lambda row: row["line_no"])
    assert len({row["line_id"] for row in rows}) == len(rows)
    lines_by_file = {}
    for row in rows:
        lines_by_file.setdefault(row["file_name"], []).append(row["line"])
        assert row["line_no"] == len(lines_by_file[row["file_name"]])
    return lines_by_file


def test_preserves_line_order_across_input_splits(spark, inbox, out):
    lines_by_file = {
        "bulk.json": [f"line {i % 700}" for i in range(3000)],
        "2024/a+b 100%.json": ["first", "", "first"],
    }
    for name, lines in lines_by_file.items():
        write_lines(inbox / name, lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        archive_new_files(spark, str(inbox), out)
    assert content(out) == lines_by_file


def test_incremental_run_appends_only_new_files(spark, inbox, out):
    write_lines(inbox / "old", ["a", "b"])
    archive_new_files(spark, str(inbox), out)
    (inbox / "new.gz").write_bytes(gzip.compress(b"c\r\nd"))

    appended_df = archive_new_files(spark, str(inbox), out)

    assert values(appended_df, "line") == ["c", "d"]
    assert content(out) == {"old": ["a", "b"], "new.gz": ["c", "d"]}


def test_archives_single_file_with_mtime_and_undecodable_lines(spark, inbox, out):
    # The invalid UTF-8 bytes are synthetic test data.
    (inbox / "damaged").write_bytes(b"good\n\xff\xfe\n")
    landed_at = datetime(2024, 3, 7, 12, tzinfo=UTC)
    os.utime(inbox / "damaged", (landed_at.timestamp(),) * 2)

    archive_new_files(spark, str(inbox / "damaged"), out)

    assert content(out) == {"damaged": ["good", None]}
    assert {row["landed_at"] for row in read_parquet_rows(out)} == {
        landed_at.replace(tzinfo=None)
    }


def test_archives_whole_text_files_exactly_once(spark, inbox, out):
    (inbox / "notes").write_bytes(b"a\r\nb\r")
    archive_new_texts(spark, str(inbox), out)
    # The invalid UTF-8 byte is synthetic test data.
    (inbox / "damaged").write_bytes(b"\xff")
    archive_new_texts(spark, str(inbox), out)

    rows = sorted(read_parquet_rows(out), key=lambda row: row["file_id"])
    assert rows[0]["file_id"] < rows[1]["file_id"]
    assert [row["body"] for row in rows] == ["a\r\nb\r", None]


def test_archives_empty_and_hidden_files_but_skips_temp_and_checksum_files(
    spark, inbox, out
):
    delivered = {
        "a": "a\n",
        "empty": "",
        "_b.txt": "b\r\n\nc",
        ".d/e": "é\r",
        "_f=1/g": "g",
    }
    for name, body in (delivered | {"_temporary/h": "h", ".other.crc": "i"}).items():
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_bytes(body.encode())

    for _ in range(2):
        archive_new_files(spark, str(inbox), f"{out}/lines")
        archive_new_texts(spark, str(inbox), f"{out}/texts")

    expected_lines = {
        name: body.splitlines() or [""] for name, body in delivered.items()
    }
    assert content(f"{out}/lines") == expected_lines
    texts = [
        (row["file_name"], row["body"]) for row in read_parquet_rows(f"{out}/texts")
    ]
    assert sorted(texts) == sorted(delivered.items())


def test_empty_file_passes_manifest_audit(spark, inbox, tmp_path):
    manifest = [("empty", "cars", None), ("empty", "text", None)]
    data_dir = tables.write_tables(tmp_path / "data", expected_files=manifest)
    (inbox / "empty").touch()
    for archive, table in [
        (archive_new_files, "car_lines"),
        (archive_new_texts, "text_files"),
    ]:
        os.remove(f"{data_dir}/{table}.parquet")
        archive(spark, str(inbox), f"{data_dir}/{table}.parquet")
    assert values(input_manifest_audit(spark, data_dir), "status") == ["ok", "ok"]


def test_missing_source_raises(spark, inbox, out):
    with pytest.raises(MissingLocationError):
        archive_new_files(spark, str(inbox / "absent"), out)
