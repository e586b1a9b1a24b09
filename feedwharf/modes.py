"""Parse modes for malformed records and save modes for existing targets."""

from __future__ import annotations

from enum import StrEnum
from typing import Self


class _Mode(StrEnum):
    """Base enum that also accepts Spark's spelling of a mode, such as ``failFast``."""

    @property
    def spark_name(self) -> str:
        return self.value.replace("_", "")

    @classmethod
    def _missing_(cls, value: object) -> Self | None:
        return next(
            (mode for mode in cls if mode.spark_name == str(value).lower()), None
        )


class ParseMode(_Mode):
    """How a load handles malformed records."""

    PERMISSIVE = "permissive"
    DROP_MALFORMED = "drop_malformed"
    FAIL_FAST = "fail_fast"


class SaveMode(_Mode):
    """How a write handles an existing target."""

    OVERWRITE = "overwrite"
    APPEND = "append"
    IGNORE = "ignore"
    ERROR_IF_EXISTS = "error_if_exists"
