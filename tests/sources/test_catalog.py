from datetime import date

import pytest

from feedwharf.errors import MissingLocationError, UnknownDatasetError
from feedwharf.feeds import STOCKS
from feedwharf.sources.catalog import Catalog, FeedDataset, FileDataset
from tests.support import write_lines


@pytest.fixture
def catalog(tmp_path):
    path = write_lines(
        tmp_path / "quotes.csv", ["symbol,date,price", "A,Mar 7 2024,1.5"]
    )
    return Catalog(
        {
            "quotes": FeedDataset(path, STOCKS),
            "guessed": FileDataset(
                path, "csv", options={"header": True, "inferSchema": True}
            ),
            "lost": FileDataset(str(tmp_path / "lost.parquet")),
        }
    )


def test_loads_dataset_by_name(spark, catalog):
    assert catalog.load(spark, "quotes").collect() == [("A", date(2024, 3, 7), 1.5)]
    assert catalog.load(spark, "guessed").collect() == [("A", "Mar 7 2024", 1.5)]


def test_unknown_dataset_error_lists_available_names(spark, catalog):
    with pytest.raises(UnknownDatasetError, match="guessed, lost, quotes"):
        catalog.load(spark, "Quotes")


def test_missing_location_raises(spark, catalog):
    with pytest.raises(MissingLocationError, match="lost.parquet"):
        catalog.load(spark, "lost")
