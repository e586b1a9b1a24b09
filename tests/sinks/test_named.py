from pathlib import Path

import pytest

from feedwharf.errors import OverwritesInputError, ReservedNameError
from feedwharf.sinks.named import NamedOutputs
from feedwharf.sources.catalog import Catalog, FileDataset
from tests.support import values, write_lines


@pytest.fixture
def outputs(tmp_path):
    inputs = {
        name: FileDataset(write_lines(tmp_path / "inputs" / name, ["{}"]), "json")
        for name in ["cars.json", "movies.json"]
    }
    return NamedOutputs(str(tmp_path), Catalog(inputs))


def test_writes_output_to_named_location(spark, outputs):
    outputs.write(spark.range(2), "copy.json", "json")
    assert values(spark.read.json(outputs.location("copy.json")), "id") == [0, 1]


def test_input_names_are_reserved(spark, outputs):
    with pytest.raises(ReservedNameError, match="cars.json, movies.json"):
        outputs.write(spark.range(2), "cars.json", "json")
    assert not Path(outputs.location("cars.json")).exists()


def test_rejects_overwriting_input_directory(spark, outputs):
    with pytest.raises(OverwritesInputError):
        outputs.write(spark.range(2), "inputs", "json")
    assert Path(outputs.location("inputs"), "cars.json").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "../elsewhere", "a/b"])
def test_rejects_path_traversal_and_invalid_names(outputs, name):
    with pytest.raises(ValueError):
        outputs.location(name)
