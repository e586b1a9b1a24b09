import pytest

from feedwharf.feeds import CARS
from feedwharf.sources.strict import load_clean_files
from tests.support import settings, read_parquet_rows, values, write_lines

# The malformed lines are synthetic test data.
FILES = {
    "clean": ['{"Name":"a"}', "", '{"Name":"a"}'],
    "cut-off": ['{"Name":"b"}', '{"Name":'],
    "misfits": [
        '{"Name":"c","Cylinders":"four"}',
        '{"Name":"c","Year":"1981-02-30"}',
        "{}",
    ],
}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rejects_only_files_with_malformed_records(
    spark, tmp_path, out, broadcast_limit
):
    for name, lines in FILES.items():
        write_lines(tmp_path / "inbox" / name, lines)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        cars_df = load_clean_files(spark, str(tmp_path / "inbox"), CARS, out)
        assert values(cars_df.select("name"), "name") == ["a", "a"]

    rejected = {
        row["file_path"].split("/")[-1]: row["n_malformed"]
        for row in read_parquet_rows(out)
    }
    assert rejected == {"cut-off": 1, "misfits": 2}
