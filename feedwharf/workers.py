"""Make the library importable for the Python workers of all executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from feedwharf import storage

_PACKAGE = Path(__file__).parent

_shipping = threading.Lock()
_supplied_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to current and future executors, once per application.

    Skipped if the library was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _shipping:
        if _PACKAGE.is_dir() and sc.applicationId not in _supplied_applications:
            archive_path = storage.qualify_path(
                spark, f"{storage.create_scratch_folder(spark)}/feedwharf.zip"
            )
            storage.create_file_atomically(spark, archive_path, _zipped_sources())
            sc.addPyFile(quote(archive_path, safe=":/@"))
            _supplied_applications.add(sc.applicationId)


def _zipped_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
