"""Errors that the library raises on purpose."""


class FeedwharfError(Exception):
    """Base of all errors raised by the library."""


class ConfigurationError(FeedwharfError):
    """The session lacks a setting that a job needs."""


class UnknownDatasetError(FeedwharfError, LookupError):
    """A catalog holds no data set of the requested name."""


class MissingLocationError(FeedwharfError, FileNotFoundError):
    """A file, folder or table version that should exist does not."""


class SchemaMismatchError(FeedwharfError):
    """Columns are absent, or have other types than required."""


class DeliveryError(FeedwharfError):
    """Expected files are missing or unreadable. The Parquet table ``faults_path`` has them all."""

    def __init__(self, message: str, faults_path: str) -> None:
        super().__init__(f"{message}. All are named in the table {faults_path}")
        self.faults_path = faults_path


class ConvergenceError(FeedwharfError):
    """An iteration has not come to rest."""


class ReservedNameError(FeedwharfError):
    """An output was given the name of a registered input."""


class OverwritesInputError(FeedwharfError):
    """A write would destroy files that serve as input."""


class ConcurrentCommitError(FeedwharfError):
    """A table gained a new version while another one was being prepared."""


class ChangedInputError(FeedwharfError):
    """A job cannot resume, because its input is no longer the one that it began with."""


class VerificationError(FeedwharfError):
    """Written data does not behave as the job that wrote it requires."""
