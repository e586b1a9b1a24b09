"""Check that jobs match their equivalent SQL on lines with small, synthetic corruptions."""

import pytest
from feedwharf.plans.deliveries.audits import strict_file_verdicts
from feedwharf.plans.index import load_equivalent_sql
from tests import tables
from tests.support import assert_same_table, run_sql

LINE = """{"Name":"ab","Acceleration":18.5,"Cylinders":40,'Turbo':true,'Origin':null}"""


@pytest.fixture(scope="module")
def damaged_data(tmp_path_factory):
    splits = [(LINE[:position], LINE[position:]) for position in range(len(LINE))]
    lines = [
        *(head for head, _ in splits),
        *(head + tail[1:] for head, tail in splits),
        *(
            head + extra_char + tail
            for head, tail in splits
            for extra_char in ",:\"'\\-. \t\0"
        ),
    ]
    files = {str(i): [line] for i, line in enumerate(lines)}
    folder = tmp_path_factory.mktemp("damaged")
    return tables.write_tables(folder, car_lines=tables.line_rows(files))


@pytest.mark.parametrize(
    "job",
    [
        strict_file_verdicts,
    ],
)
def test_job_matches_equivalent_sql_on_corrupted_lines(spark, damaged_data, job):
    expected = run_sql(load_equivalent_sql(job), damaged_data)
    assert_same_table(job(spark, damaged_data).toArrow(), expected)
