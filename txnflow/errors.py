"""Exceptions that callers are expected to handle."""


class TxnflowError(Exception):
    """Base class for all txnflow exceptions."""


class BatchRejectedError(TxnflowError):
    """A batch cannot be staged. The staged table is unchanged."""


class LeaseError(TxnflowError):
    """Another writer holds, or has taken over, the lease required to update a watermark."""


class WatermarkNotSavedError(TxnflowError):
    """A watermark could not be saved and is known to still have its previous value."""


class IncompleteWriteError(TxnflowError):
    """The rows in the database do not exactly match the rows sent. The target is unchanged."""
