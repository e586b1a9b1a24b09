from collections import Counter
from datetime import date

import pytest

from feedwharf.cli import main
from feedwharf.errors import ConvergenceError, VerificationError
from feedwharf.sinks.compaction import (
    compact,
    stage_compaction,
    find_partitions_to_compact,
)
from feedwharf.sinks.partitioned import PartitionedTable
from tests.support import row_multiset, data_files, values


@pytest.fixture
def table(spark, out):
    """Create a table with duplicate rows: six files each in partitions 1 and null, one in 2."""
    table = PartitionedTable(spark, out, "part")
    part_expr = "CASE WHEN id = 0 THEN 2 WHEN id % 2 = 1 THEN 1 END AS part"
    table.create(
        spark.range(60, numPartitions=6).selectExpr(
            "nullif(id % 7, 0) AS id", part_expr
        )
    )
    return table


def n_files(table):
    return Counter(row.part for row in table.files().collect())


def test_merges_small_files_and_skips_compacted_partitions(table, out):
    rows = row_multiset(table.read())
    old_files = set(data_files(out))
    compact(table)
    assert row_multiset(table.read()) == rows
    assert n_files(table) == {None: 1, 1: 1, 2: 1}

    files = set(data_files(out))
    assert old_files < files and len(files - old_files) == 2
    superseded = {
        file for folder in table.superseded_folders() for file in data_files(folder)
    }
    assert superseded == {file for file in old_files if file.parent.name != "part=2"}
    compact(table)
    assert set(data_files(out)) == files


def test_rewrites_partitions_in_one_job_with_one_task_each(spark, table, out):
    old_files = set(data_files(out))
    compact(table)
    new_files = set(data_files(out)) - old_files
    versions = {file.parents[1] for file in new_files}
    assert len(versions) == (1 if spark.sparkContext.defaultParallelism > 1 else 2)
    assert len({(file.parents[1], file.name.split("-")[1]) for file in new_files}) == 2


def test_compacts_partitions_with_very_different_row_sizes(spark, out):
    table = PartitionedTable(spark, out, "part")
    target_bytes = 40_000
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "IF(id % 40 = 0, sha2(string(id), 512), '') AS text", "int(id % 40 = 0) AS part"
    )
    table.create(df)
    compact(table, target_bytes)
    assert not find_partitions_to_compact(table, target_bytes) and row_multiset(
        table.read()
    ) == row_multiset(df)


def test_interrupted_compaction_leaves_table_unchanged_and_resumes(table, out):
    rows = row_multiset(table.read())
    n_old_files = len(data_files(out))
    stage_compaction(table, find_partitions_to_compact(table, 2**20)[0], 2**20)
    assert row_multiset(table.read()) == rows and n_files(table) == {
        None: 6,
        1: 6,
        2: 1,
    }

    compact(table)
    assert (
        row_multiset(table.read()) == rows and len(data_files(out)) == n_old_files + 2
    )


@pytest.mark.parametrize("n_files_before", [1, 60])
def test_output_files_are_near_target_size(spark, out, n_files_before):
    table = PartitionedTable(spark, out, "part")
    target_bytes = 40_000
    df = spark.range(30_000, numPartitions=n_files_before).selectExpr(
        "xxhash64(id) id", "1 part"
    )
    table.create(df)
    compact(table, target_bytes)

    sizes = values(table.files(), "n_bytes")
    assert (
        1 < len(sizes) <= 1 + sum(sizes) / (target_bytes / 4)
        and max(sizes) <= 2 * target_bytes
    )
    assert row_multiset(table.read()) == row_multiset(df)


def test_unreachable_target_size_raises_without_publishing(table):
    with pytest.raises(ConvergenceError):
        compact(table, target_bytes=100)
    assert n_files(table) == {None: 6, 1: 6, 2: 1}


def test_rewrite_that_drops_duplicates_is_not_published(table, monkeypatch):
    original_stage = table.stage_partitions
    monkeypatch.setattr(
        table,
        "stage_partitions",
        lambda parts, df, **options: original_stage(parts, df.distinct()),
    )
    with pytest.raises(VerificationError):
        compact(table)
    assert table.read().count() == 60


def test_cli_compacts_table(table, out):
    main(["compact", out, "--by", "part"])
    assert n_files(table) == {None: 1, 1: 1, 2: 1}
