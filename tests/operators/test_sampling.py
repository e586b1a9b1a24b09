import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwharf.operators.sampling import stratified_sample
from tests.support import row_multiset, settings

SIZES = {"hot": 30_000, "Hot": 700, "": 11, "pair": 2, None: 1}


@pytest.fixture(scope="module")
def file(tmp_path_factory):
    """Write a Parquet file in which each stratum repeats one row per half, flagged by ``is_early``."""
    rows = [
        {"stratum": stratum, "is_early": 2 * position < size}
        for stratum, size in SIZES.items()
        for position in range(size)
    ]
    path = tmp_path_factory.mktemp("strata") / "rows.parquet"
    pq.write_table(pa.Table.from_pylist(rows), path, row_group_size=2000)
    return str(path)


def sample(spark, path, fraction=0.1, seed=0):
    return row_multiset(
        stratified_sample(spark.read.parquet(path), ["stratum"], fraction, seed)
    )


def test_samples_each_stratum_proportionally_and_uniformly(spark, file):
    sample_counts = sample(spark, file)
    for stratum, size in SIZES.items():
        n_sampled = sample_counts[stratum, True] + sample_counts[stratum, False]
        assert abs(n_sampled - math.ceil(size / 10)) <= math.sqrt(size) / 10
    assert sample_counts["hot", True] == pytest.approx(1500, abs=100)


def test_sample_depends_on_seed_but_not_partitioning(spark, file):
    sample_counts = sample(spark, file)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert sample(spark, file) == sample_counts
    assert sample(spark, file, seed=1) != sample_counts


def test_sample_is_independent_of_file_layout_and_row_order(spark, tmp_path):
    df = spark.range(3000).selectExpr("string(id % 3) AS stratum", "id % 1000 AS value")
    df.coalesce(1).write.parquet(str(tmp_path / "whole"))
    df.repartition(5).write.parquet(str(tmp_path / "split"))
    assert sample(spark, str(tmp_path / "whole")) == sample(
        spark, str(tmp_path / "split")
    )


def test_fraction_of_one_keeps_all_rows(spark, file):
    assert sample(spark, file, fraction=1).total() == sum(SIZES.values())


@pytest.mark.parametrize("fraction", [0, 1.5])
def test_rejects_out_of_range_fraction(spark, file, fraction):
    with pytest.raises(ValueError):
        sample(spark, file, fraction)
