from datetime import date

import pytest
from pyspark.sql.functions import col

from feedwharf.functions.dates import parse_date

DATE_FORMAT_TEMPLATES = {
    "yyyy-MM-dd": "{0:%Y-%m-%d}",
    "dd-MM-yyyy": "{0:%d-%m-%Y}",
    "d-MMM-yy": "{0.day}-{0:%b-%y}",
    "dd MMM yy": "{0:%d %b %y}",
    "MMM d yyyy": "{0:%b} {0.day} {0.year}",
    "M/d/yyyy": "{0.month}/{0.day}/{0.year}",
    "d MMMM yyyy": "{0.day} {0:%B %Y}",
}


@pytest.mark.parametrize(
    "pattern, last_year", [("yyyy-MM-dd HH", 2030), ("dd MMM yy", 1999)]
)
def test_parse_date_rejects_unsupported_arguments(spark, pattern, last_year):
    with pytest.raises(ValueError):
        parse_date(col("text"), pattern, last_year)
