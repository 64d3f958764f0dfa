"""Errors that a user can fix by changing a parameter, supplying data or running another job first."""


class PanelError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class NotStoredError(PanelError):
    """A job needs a table or model that has not been written yet."""


class UnusableDataError(PanelError):
    """The job cannot use the input data, for example because there are no training rows."""


class InvalidArgumentError(PanelError, ValueError):
    """A job was called with an invalid argument."""


class ConflictError(PanelError):
    """A concurrent writer modified a table after a job read it and before the job committed its own change."""
