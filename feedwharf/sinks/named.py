"""Named outputs that cannot collide with the registered inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwharf import storage
from feedwharf.errors import OverwritesInputError, ReservedNameError
from feedwharf.sinks.files import write_files
from feedwharf.sources.catalog import Catalog


@dataclass(frozen=True)
class NamedOutputs:
    """A folder of named outputs that must not reuse an input's name or overlap its path."""

    folder: str
    inputs: Catalog

    def location(self, name: str) -> str:
        """Return the path of the named output, whether or not it exists."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"an output needs a plain name, not {name!r}")
        return f"{self.folder}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        file_format: str | None = None,
        **options: str | bool,
    ) -> str:
        """Overwrite the output ``name`` and return its path. A rejected write modifies no files."""
        if name in self.inputs.names:
            reserved = ", ".join(self.inputs.names)
            raise ReservedNameError(f"{name!r} names an input; reserved are {reserved}")
        spark = df.sparkSession
        output_path = storage.qualify_path(spark, self.location(name))
        for input_name, dataset in self.inputs.datasets.items():
            input_path = storage.qualify_path(spark, dataset.location)
            if storage.is_within(input_path, output_path) or storage.is_within(
                output_path, input_path
            ):
                raise OverwritesInputError(
                    f"{output_path} overlaps the input {input_name!r}"
                )
        write_files(df, output_path, file_format, **options)
        return output_path
