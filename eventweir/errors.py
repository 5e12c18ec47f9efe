"""Custom exceptions raised by eventweir jobs."""


class EventweirError(Exception):
    """Base class for all eventweir exceptions."""


class SchemaMismatch(EventweirError):
    """A required column is missing from a table or has the wrong data type."""


class CommitConflict(EventweirError):
    """A concurrent writer modified state that the transaction depends on."""


class LeaseExpired(CommitConflict):
    """A write to the landing tables exceeded its lease, and curation has advanced past it."""


class NoTrainingData(EventweirError):
    """No labels are eligible for training, or none of the eligible labels have complete features."""


class DatasetRejected(EventweirError):
    """A training set failed the dataset quality gate."""


class ModelUnavailable(EventweirError):
    """A model name and alias do not resolve to a usable model."""
