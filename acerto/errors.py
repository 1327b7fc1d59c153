"""Exceptions for user-actionable errors, as opposed to bugs and cluster failures."""


class ReconciliationError(Exception):
    """Base class for this library's exceptions."""


class UnknownMarketplaceError(ReconciliationError):
    """The name is not one of the supported marketplaces."""


class BadParameterError(ReconciliationError):
    """A job received an unknown parameter or an invalid value."""


class NoSnapshotError(ReconciliationError):
    """The archive contains no files for the requested marketplace and date."""


class InvalidInputError(ReconciliationError):
    """The input has errors that the selected error mode does not allow."""


class NoPublishedOutputError(ReconciliationError):
    """The directory contains no published output."""


class NoSharedFolderError(ReconciliationError):
    """No shared directory accessible to all executors is configured."""


class HistoryChangedError(ReconciliationError):
    """Previously ingested rows are missing, or new rows have been inserted among them."""
