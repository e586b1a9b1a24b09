from datetime import date

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from feedwharf import storage
from feedwharf.errors import OverwritesInputError
from feedwharf.sinks.files import materialize, materialize_intermediate, write_files
from feedwharf.sources.files import read_files
from tests.support import data_files, settings, values


@pytest.mark.parametrize(
    "mode, left", [("overwrite", [5]), ("append", [0, 5]), ("ignore", [0])]
)
def test_write_to_existing_path_respects_save_mode(spark, out, mode, left):
    write_files(spark.range(1), out)
    write_files(spark.range(5, 6), out, mode=mode)
    assert values(read_files(spark, out), "id") == left


def test_error_if_exists_mode_raises_on_existing_path(spark, out):
    write_files(spark.range(1), out, mode="errorIfExists")
    files_before = data_files(out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_files(spark.range(1), out, mode="errorIfExists")
    assert data_files(out) == files_before


def test_defaults_to_snappy_parquet_with_one_file_per_task(spark, out):
    write_files(spark.range(30, numPartitions=3), out)
    assert [file.suffixes for file in data_files(out)] == [[".snappy", ".parquet"]] * 3


def test_accepts_path_and_options_in_one_dict(spark, out):
    options = {"path": out, "compression": "gzip"}
    write_files(spark.range(1, numPartitions=1), file_format="json", **options)
    assert [file.suffixes for file in data_files(out)] == [[".json", ".gz"]]


@pytest.mark.parametrize("target", ["table", "table/", "table/../table", "."])
def test_rejects_overwriting_input_path(spark, out, target):
    df = materialize(spark.range(3), f"{out}/table")
    files_before = data_files(out)
    with pytest.raises(OverwritesInputError):
        write_files(df.filter("id > 0").union(spark.range(1)), f"{out}/{target}")
    assert data_files(out) == files_before


def test_allows_overwriting_sibling_path_with_shared_prefix(spark, out):
    write_files(spark.range(1), f"{out}/table")
    copied_df = materialize(
        materialize(spark.range(2), f"{out}/table_2"), f"{out}/table"
    )
    assert values(copied_df, "id") == [0, 1]


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, out):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        materialize(spark.range(1).selectExpr("id", "1 AS part"), out, ["part"])
        df = materialize(spark.range(1).selectExpr("id", "2 AS part"), out, ["part"])
    assert values(df, "part") == [2]


EDGE_CASE_TEXT = st.none() | st.text(
    "a \t\r\n\"'\\,#\0\N{LINE SEPARATOR}\N{AUTOMOBILE}", max_size=6
)


def test_intermediate_results_are_written_to_shared_storage(spark):
    files = storage.input_files(materialize_intermediate(spark.range(3)))
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert files and all(storage.is_within(file, checkpoint_dir) for file in files)
