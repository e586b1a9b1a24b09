import pytest

from feedwharf.operators import sketches

N_ROWS = 200_000


@pytest.fixture
def numbers(spark):
    return spark.range(N_ROWS, numPartitions=16)


def test_finds_frequent_values_when_long_tail_exceeds_sketch_capacity(numbers):
    value_expr = """CASE
        WHEN id < 2000 THEN 'in one task'
        WHEN id % 3 = 0 THEN 'hot'
        WHEN id % 300 = 1 THEN 'too rare'
        ELSE string(id)
    END AS value"""
    estimated_counts = dict(
        sketches.frequent_values(
            numbers.selectExpr(value_expr), "value", 0.01
        ).collect()
    )

    exact_counts = {"in one task": 2000, "hot": 66_000}
    assert estimated_counts.keys() == exact_counts.keys()
    assert all(
        0 <= estimated_counts[value] - exact_counts[value] <= N_ROWS / 1000
        for value in exact_counts
    )


def test_group_quantiles_stay_within_rank_error_across_partitions(numbers):
    ranks_df = numbers.selectExpr("'all' AS name", "id + 1 AS rank")
    quantiles = sketches.group_quantiles(
        ranks_df, "name", "rank", {"low": 0.05, "mid": 0.5}
    ).first()
    assert quantiles.n_values == N_ROWS
    assert (quantiles.low, quantiles.mid) == pytest.approx(
        (10_000, 100_000), abs=0.002 * N_ROWS
    )


def test_distinct_counts_are_approximate_at_high_cardinality_and_exact_at_low(numbers):
    df = numbers.selectExpr(
        "id", "IF(id % 2 = 0, '', ' ') AS blank", "date(NULL) AS unknown"
    )
    counts_by_column = {
        name: counts
        for name, *counts in sketches.approximate_distinct_counts(df).collect()
    }
    assert counts_by_column == {
        "id": [N_ROWS, pytest.approx(N_ROWS, rel=0.03)],
        "blank": [N_ROWS, 2],
        "unknown": [0, 0],
    }
